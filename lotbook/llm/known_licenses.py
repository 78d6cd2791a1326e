"""Reference data for license detection: rows of license (an SPDX identifier) and either a text or its digest."""

from collections.abc import Iterator
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

# Common names of unversioned licenses.
_LICENSE_ALIASES = {
    "MIT": ("MIT", "Expat"),
    "ISC": ("ISC",),
    "0BSD": ("0BSD", "BSD Zero Clause"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "Zlib": ("zlib",),
    "Unlicense": ("Unlicense",),
}

# Maps each license family to its full name and the versions in use.
_LICENSE_FAMILIES = {
    "Apache": ("Apache License", ("2.0",)),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "CC0": ("Creative Commons Zero", ("1.0",)),
    "CC-BY": ("Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
}

# The parts of a one-sentence notice, such as "This work is licensed under the MIT License."
_SUBJECTS = "", "This work is", "This project is", "This software is", "This file is"
_GRANTS = "licensed under", "released under", "distributed under"
_ARTICLES = "", "the"

# Canonical digests of long licenses as published. A second digest covers the text without its closing instructions.
_LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    ("CC0-1.0", "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for spdx_id, names in _LICENSE_ALIASES.items():
        yield from (
            (spdx_id, f"{name}{suffix}")
            for name in names
            for suffix in ("", " License")
        )
    for family, (full_name, versions) in _LICENSE_FAMILIES.items():
        for version, name, version_prefix in product(
            versions, (family, full_name), ("", "v", "version")
        ):
            version_variants = dict.fromkeys([version, version.removesuffix(".0")])
            yield from (
                (f"{family}-{version}", f"{name} {version_prefix} {variant}")
                for variant in version_variants
            )


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for spdx_id in dict(_iter_license_names()):
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
    for (spdx_id, name), *prefix_parts in product(
        _iter_license_names(), _SUBJECTS, _GRANTS, _ARTICLES
    ):
        yield spdx_id, " ".join([*prefix_parts, name])
    for file in (resources.files(__package__) / "license_texts").iterdir():
        spdx_id, text = file.name.removesuffix(".txt").removesuffix(
            ".notice"
        ), file.read_text(encoding="utf-8")
        title_templates = "{0} License", "The {0} License", "The {0} License ({0})"
        titles = [
            "",
            *(
                template.format(name)
                for name in _LICENSE_ALIASES.get(spdx_id, ())
                for template in title_templates
            ),
        ]
        yield from ((spdx_id, f"{title}\n\n{text}") for title in titles)


def load_common_licenses(spark: SparkSession) -> DataFrame:
    """Load the texts of short licenses, the digests and standard notices of long ones, and one-sentence notices."""
    rows = [(spdx_id, text, None) for spdx_id, text in _iter_license_texts()]
    rows += [(spdx_id, None, digest) for spdx_id, digest in _LONG_TEXT_DIGESTS]
    return spark.createDataFrame(
        pa.table(list(map(pa.array, zip(*rows))), ["license", "text", "digest"])
    )


def read_license_folder(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read licenses from files named IDENTIFIER.txt, as in the SPDX license list."""
    spdx_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    texts = spark.read.text(license_dir, wholetext=True, pathGlobFilter="*.txt")
    return texts.select(spdx_id.alias("license"), col("value").alias("text"))

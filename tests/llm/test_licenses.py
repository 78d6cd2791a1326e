"""License detection tests. All copyright holders are fictitious."""

import textwrap
from collections import Counter
from importlib import resources
from pathlib import Path

import pytest

from lotbook.llm.known_licenses import ALL_RIGHTS_RESERVED, read_license_folder
from lotbook.llm.licenses import find_license_matches, run_license_scan, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import collect_dicts, collect_tuples

MIT, BSD = (
    (resources.files("lotbook.llm") / "license_texts" / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_matching_ignores_formatting_but_not_wording(spark):
    mit_comment = "\r\n".join(
        f" * {line}" for line in textwrap.wrap(MIT.upper().replace('"', "“"), 31)
    )
    bsd_variant = (
        BSD.replace("1.", "(a)")
        .replace("2.", "*")
        .replace("HOLDER OR", "OWNER OR")
        .replace(" and ", " & ")
    )
    full_text_cases = {
        f"The MIT Licence\n\nCopyright (c) 2031 Ada Example\n\n{MIT}": ("MIT",),
        mit_comment: ("MIT",),
        f"# © Example Ltd.\n# All rights reserved.\n{bsd_variant}": ("BSD-3-Clause",),
    }
    partial_cases = {
        MIT.replace("free of charge", "for a fee"): (),
        f"{MIT}Not for use on Sundays.": (),
        textwrap.indent(f"Copyright 2031 Ada Example\n\n{BSD}", "# ", bool)
        + "\nimport os\n": ("BSD-3-Clause",),
        "This is not released under the MIT License.": (),
        f"// SPDX-License-Identifier: ISC\n{LONG_TEXT}\nlicenced under CC-BY-SA 4.0": (
            "CC-BY-SA-4.0",
            "ISC",
        ),
        "Intro.\n\nThis file is distributed\nunder the GPL v2.\n\nEnd.": ("GPL-2.0",),
    }
    rows = [*enumerate([*full_text_cases, *partial_cases]), *EDGE_CASE_ROWS]
    expected = Counter(
        (
            doc_id,
            (full_text_cases | partial_cases).get(text, ()),
            text in full_text_cases,
        )
        for doc_id, text in rows
    )
    result_rows = collect_dicts(scan_licenses(documents(spark, rows)))
    assert (
        Counter(
            (row["doc_id"], tuple(row["licenses"]), row["is_license_text"])
            for row in result_rows
        )
        == expected
    )
    assert all(row["has_license"] == bool(row["licenses"]) for row in result_rows)


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_matches_long_licenses_by_digest(spark):
    apache, gpl, mpl = (
        (SYSTEM_LICENSES / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    apache_terms = apache.partition("APPENDIX")[0]
    expected = {
        apache.replace("[yyyy] [name of copyright owner]", "2031 Ada Example"): [
            "Apache-2.0"
        ],
        apache_terms.upper(): ["Apache-2.0"],
        apache_terms.replace("royalty-free", "royalty-bearing"): [],
        gpl.replace("https", "http").replace("\n", "\r\n"): ["GPL-3.0"],
        textwrap.indent(mpl, "// "): ["MPL-2.0"],
    }
    result = (
        scan_licenses(documents(spark, enumerate(expected)))
        .orderBy("doc_id")
        .select("licenses", "is_license_text")
    )
    assert collect_tuples(result) == [
        (licenses, bool(licenses)) for licenses in expected.values()
    ]


def test_loads_custom_licenses_from_folder(spark, tmp_path):
    for name, text in {
        "Own-1.0": "Do as you\nplease.",
        "Twin-1.0": "Do as you please!",
        "Blank": "---",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    custom_licenses = read_license_folder(spark, str(tmp_path))
    matches = find_license_matches(
        documents(spark, [(1, "Terms\ndo as you please\n\n"), (2, "")]), custom_licenses
    )
    assert sorted(collect_tuples(matches.drop("digest"))) == [
        (1, "line", 1, "Own-1.0"),
        (1, "line", 1, "Twin-1.0"),
    ]
    assert scan_licenses(documents(spark, []), custom_licenses).isEmpty()


def test_detects_sample_notices_without_python_udfs(spark, sample_dir):
    result = run_license_scan(spark, sample_dir)
    expected = {
        doc_id: sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert dict(collect_tuples(result.select("doc_id", "licenses"))) == expected
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()

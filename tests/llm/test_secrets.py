"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from lotbook.llm import randomness
from tests.support import collect_tuples

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NAME_PARTS = "abstract buffer channel default event factory handler input manager request service stream table".split()


def find_expected_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_significance_decreases_for_short_tokens_and_multiple_comparisons(spark):
    def select_significant(*p_values: float):
        return randomness.benjamini_hochberg(lit(list(p_values)), lambda p: p, 0.1)

    p_short, p_long = (
        randomness.ordinary_text_p_value(lit(6.0), lit(length)) for length in (20, 60)
    )
    checks = (
        p_short > 10 * p_long,
        select_significant(0.09),
        select_significant(0.9, 0.09),
        select_significant(0.06, 0.9, 0.05),
    )
    assert collect_tuples(spark.range(1).select(*checks)) == [
        (True, [0.09], [], [0.06, 0.05])
    ]

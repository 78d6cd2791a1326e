"""Randomness tests that distinguish strings such as keys from words, names and paths, using only built-in functions.

A string's encoding is the smallest common alphabet containing all its characters. Four tests each give a p-value under
the null hypothesis of uniform, independent draws from that alphabet: chi-squared on symbols, chi-squared on character
classes, runs above and below the midpoint, and serial correlation. The sum of the negative log p-values, as in Fisher's
method, is the string's surprisal. It is about 4 for a random string of any length, and grows with length otherwise.
"""

import math
import re
from collections.abc import Callable
from functools import partial, reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    cbrt,
    coalesce,
    create_map,
    exp,
    instr,
    lit,
    log1p,
    octet_length,
    regexp_count,
    replace,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from lotbook.llm.columns import indices, let, total

_ALPHANUMERIC = ascii_uppercase + ascii_lowercase + digits

# Alphabets of common encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
}
_WORD_OR_NUMBER_PATTERN = "^([A-Z]?[a-z]*|[A-Z]*|[0-9]*)$"
_CHARACTER_CLASSES = "[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]"

_NUM_TESTS = 4
# With four independent tests, about one random string in a million exceeds this surprisal.
MAX_SURPRISAL = 21.0
# Expected increase in surprisal per character of a name or path.
SURPRISAL_PER_CHARACTER = 0.7


def detect_encoding(token: Column) -> Column:
    """Return the name of the token's encoding, or null if it is a plain word or number or matches no alphabet."""
    matches = (
        when(token.rlike(f"^[{re.escape(symbols)}]+$"), name)
        for name, symbols in ALPHABETS.items()
    )
    return when(~token.rlike(_WORD_OR_NUMBER_PATTERN), coalesce(*matches))


def _two_sided_surprisal(z: Column) -> Column:
    """Approximate -ln P(|Z| > |z|) for a standard normal Z, following Lin (1989)."""
    return let(F.abs(z), lambda abs_z: abs_z * (0.717 + 0.416 * abs_z))


def _chi_squared_surprisal(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate -ln of the upper-tail probability using the Wilson-Hilferty cube root transformation."""

    def upper_tail_surprisal(z: Column) -> Column:
        two_sided = _two_sided_surprisal(z)
        return when(z >= 0, two_sided + math.log(2)).otherwise(
            -log1p(-exp(-two_sided) / 2)
        )

    z_score = let(
        degrees_of_freedom,
        lambda k: (cbrt(statistic / k) - 1 + 2 / (9 * k)) / sqrt(2 / (9 * k)),
    )
    return let(z_score, upper_tail_surprisal)


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    length = octet_length(token)
    alphabet_size = octet_length(alphabet)
    sum_squares = total(
        split(alphabet, ""),
        lambda symbol: F.pow(length - octet_length(replace(token, symbol)), 2),
    )
    return _chi_squared_surprisal(
        sum_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared surprisal over character classes: digit, uppercase, lowercase and other.

    With so few classes, even a short token has adequate expected counts.
    """

    def chi_squared_term(pattern: str) -> Column:
        expected_count = (
            regexp_count(alphabet, lit(pattern))
            / octet_length(alphabet)
            * octet_length(token)
        )
        return let(
            expected_count,
            lambda expected: try_divide(
                F.pow(regexp_count(token, lit(pattern)) - expected, 2), expected
            ),
        )

    terms = F.filter(
        array(*map(chi_squared_term, _CHARACTER_CLASSES)), lambda term: term.isNotNull()
    )
    return let(
        terms,
        lambda bound_terms: _chi_squared_surprisal(
            total(bound_terms, lambda term: term), size(bound_terms) - 1
        ),
    )


def _independence(token: Column, alphabet: Column) -> Column:
    """Sum the surprisals of the runs and serial correlation tests, on symbols scaled to mean 0 and variance 1."""
    length = octet_length(token)
    alphabet_size = octet_length(alphabet)
    mean = (alphabet_size + 1) / 2
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)

    def make_state(last: Column, runs: Column, serial: Column) -> Column:
        return struct(last.alias("last"), runs.alias("runs"), serial.alias("serial"))

    def add_value(acc: Column, value: Column) -> Column:
        # A negative product ends a run, so the sum of signs measures how far the run count deviates from its mean.
        product = acc["last"] * value
        return make_state(value, acc["runs"] + signum(product), acc["serial"] + product)

    def sum_surprisals(state: Column) -> Column:
        return _two_sided_surprisal(
            state["runs"] / sqrt(length - 1)
        ) + _two_sided_surprisal(state["serial"] / sqrt(length - 1))

    def aggregate_symbols(symbols: Column) -> Column:
        def add_symbol(acc: Column, index: Column) -> Column:
            rank = instr(alphabet, substring(symbols, index + 1, 1).cast("string"))
            return let((rank - mean) / stddev, partial(add_value, acc))

        return aggregate(
            indices(lit(0), length),
            make_state(*[lit(0.0)] * 3),
            add_symbol,
            sum_surprisals,
        )

    # Cast to binary for constant-time indexing; indexing a string scans from the start.
    return let(token.cast("binary"), aggregate_symbols)


def token_surprisal(token: Column, encoding: Column) -> Column:
    """Return the total surprisal across all tests for a token of at least two characters in the given encoding."""
    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )
    tests = _symbol_uniformity, _class_uniformity, _independence
    return let(
        alphabets[encoding],
        lambda alphabet: reduce(add, (test(token, alphabet) for test in tests)),
    )


def ordinary_text_p_value(surprisal: Column, length: Column) -> Column:
    """Return the probability that ordinary text of this length has at most the given surprisal.

    The surprisal of ordinary text is assumed to be gamma-distributed, like Fisher's statistic, with a mean that grows
    with length. A short token, on which the tests have little power, must therefore look more random than a long one.
    """

    def gamma_cdf(x: Column) -> Column:
        return 1 - exp(-x) * reduce(
            add,
            (F.pow(x, power) / math.factorial(power) for power in range(_NUM_TESTS)),
        )

    return let(
        surprisal / (1 + SURPRISAL_PER_CHARACTER * length / _NUM_TESTS), gamma_cdf
    )


def benjamini_hochberg(
    candidates: Column, p_value: Callable[[Column], Column], fdr: float
) -> Column:
    """Return the candidates that are significant under the Benjamini-Hochberg procedure at false discovery rate ``fdr``."""

    def filter_significant(bound_candidates: Column) -> Column:
        sorted_p_values = sort_array(
            transform(bound_candidates, lambda candidate: p_value(candidate))
        )
        max_p_value = array_max(
            F.filter(
                sorted_p_values,
                lambda p, index: p * size(bound_candidates) <= fdr * (index + 1),
            )
        )
        return let(
            max_p_value,
            lambda threshold: F.filter(
                bound_candidates, lambda candidate: p_value(candidate) <= threshold
            ),
        )

    return let(candidates, filter_significant)

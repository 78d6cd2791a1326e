"""String normalization. Case conversion is ASCII-only, so strings that differ in other letters stay distinct."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, when


def ascii_upper(text: Column) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def trimmed_or_null(col_name: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return when(trim(col_name) != "", trim(col_name))

"""Helpers for trade edits, which are change events that each contain the full row after the change."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr

from lotbook.operators.ranking import last_per_key

# Event-time ordering of edits. edit_id alone only gives the arrival order.
EDIT_ORDER = ("edited_at", "edit_id")


def is_delete() -> Column:
    return col("edit_kind").eqNullSafe("delete")


def has_trade_id() -> Column:
    return col("trade_id").isNotNull()


def changed_columns(before: str, after: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the given fields that differ between two struct columns (null-safe)."""
    return concat_ws(
        ",",
        *(
            expr(f"IF({before}.{name} <=> {after}.{name}, NULL, '{name}')")
            for name in fields
        ),
    )


def get_latest_edits(edits_df: DataFrame) -> DataFrame:
    """Return the latest edit for each trade, regardless of duplicate or out-of-order delivery."""
    return last_per_key(edits_df.where(has_trade_id()), ["trade_id"], EDIT_ORDER)

"""Skew-resistant running sums, lag and lead over groups of any size.

A window function sends each group to one task. That is fine for a group with one row per day, but not for
all trades of an account or all edits of a trade. Here the rows are range-partitioned by the sort order into
evenly sized slices, so that a large group spans many slices. Each slice is then scanned independently, starting
from one seed row that aggregates the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    desc_nulls_first,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from lotbook.session import checkpointed

_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in a fixed order within their groups. Create with ``sort`` and convert back with ``to_frame``."""

    rows: DataFrame
    keys: tuple[str, ...]
    slice_count: int

    @classmethod
    def sort(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition and sort the rows. Ties are ordered arbitrarily and are also distributed across slices."""
        sort_cols = [*keys, *order_by]
        partitioned = (
            df.withColumn(_SLICE, spark_partition_id())
            .repartitionByRange(*sort_cols, _SLICE)
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
            )
        )
        # Range boundaries are sampled, so checkpoint to keep them stable when the rows are read again.
        materialized = checkpointed(partitioned)
        return cls(
            materialized, tuple(keys), max(materialized.rdd.getNumPartitions(), 1)
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SLICE, _POSITION)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, rows=self.rows.where(condition))

    def drop(self, *columns: str) -> "OrderedGroups":
        return replace(self, rows=self.rows.drop(*columns))

    def checkpointed(self) -> "OrderedGroups":
        """Checkpoint to truncate the lineage. Use in long chains of scans, as each scan reads its input twice."""
        return replace(self, rows=checkpointed(self.rows))

    def running_sums(self, **amounts: Column) -> "OrderedGroups":
        """Add a running sum of each amount within its group, up to and including the current row."""
        return self.sums(running=amounts, overall={})

    def sums(
        self, running: Mapping[str, Column], overall: Mapping[str, Column]
    ) -> "OrderedGroups":
        """Add running sums and group totals in one scan. ``overall`` amounts must not be null."""
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        summary_window = self._across()
        slice_window = self._within()
        seed = {
            name: F.sum(name).over(summary_window.rowsBetween(start, -1))
            for name in running
        }
        seed |= {
            name: F.sum(name).over(summary_window.rowsBetween(start, end)) - col(name)
            for name in overall
        }
        result = {
            name: F.sum(name).over(slice_window.rowsBetween(start, Window.currentRow))
            for name in running
        }
        result |= {
            name: F.sum(name).over(slice_window.rowsBetween(start, end))
            for name in overall
        }
        summary = [F.sum(name).alias(name) for name in result]
        return self._scan(
            self.rows.withColumns({**running, **overall}), summary, seed, result
        )

    def previous(self, **values: Column) -> "OrderedGroups":
        """Add each value from the group's previous row (lag), or null for the first row."""
        return self._neighbour(values, backwards=False)

    def following(self, **values: Column) -> "OrderedGroups":
        """Add each value from the group's next row (lead), or null for the last row."""
        return self._neighbour(values, backwards=True)

    def _neighbour(self, values: dict[str, Column], backwards: bool) -> "OrderedGroups":
        boundary_agg = min_by if backwards else max_by
        return self._scan(
            self.rows.withColumns(values),
            summary=[boundary_agg(name, _POSITION).alias(name) for name in values],
            seed={name: lag(name).over(self._across(backwards)) for name in values},
            result={name: lag(name).over(self._within(backwards)) for name in values},
            backwards=backwards,
        )

    def _scan(
        self,
        df: DataFrame,
        summary: list[Column],
        seed: dict[str, Column],
        result: dict[str, Column],
        backwards: bool = False,
    ) -> "OrderedGroups":
        group_window = self._across(backwards).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        seeds = (
            df.groupBy(_SLICE, *self.keys)
            .agg(*summary)
            .withColumns({**seed, "_slices": count("*").over(group_window)})
            .where(col("_slices") > 1)
            .drop("_slices")
        )
        # Give each slice its own partition, preserving its order. Hash partitioning could co-locate large slices.
        seeded = df.unionByName(seeds, allowMissingColumns=True).repartitionById(
            self.slice_count, _SLICE
        )
        return replace(
            self, rows=seeded.withColumns(result).where(col(_POSITION).isNotNull())
        )

    def _across(self, backwards: bool = False) -> WindowSpec:
        """Return a window over a group's summaries, which have at most one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(
            desc(_SLICE) if backwards else _SLICE
        )

    def _within(self, backwards: bool = False) -> WindowSpec:
        """Return a window over a group's rows in one slice. The seed row has a null position, so it sorts first."""
        order_by = (
            desc_nulls_first(_POSITION) if backwards else asc_nulls_first(_POSITION)
        )
        return Window.partitionBy(_SLICE, *self.keys).orderBy(order_by)

"""Distributed row numbers and running sums, maxima and minima over a global ordering.

A window over a whole table, or over a skewed group that holds a third of it, runs in a single task.
This module range-partitions the rows instead. Each partition runs its own window, and the contribution
of the preceding partitions is computed from one aggregate per partition.

Range boundaries are sampled, so the partitions are staged to keep them stable for later steps. Sampling
evaluates the input a second time, so stage any input that is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from hirelake.scratch import staged

_RANGE = "_range"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_row_number(
    df: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number by ``order``. The rows are shuffled only once."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = staged(
        sorted_df.withColumns(
            {_RANGE: spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Generated ids are consecutive within a partition, so a per-partition offset turns them into row numbers.
    stats = partitioned.groupBy(_RANGE).agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets = stats.select(
        _RANGE,
        (F.sum("size").over(Window.orderBy(_RANGE)) - col("last")).alias("_shift"),
    )
    # Safe to broadcast: there is at most one offset per shuffle partition.
    with_offsets = partitioned.join(broadcast(offsets), _RANGE)
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(name)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows, ordered within each group. Each running aggregate returns a copy with one more column."""

    _ranged: DataFrame
    _order: tuple[str, ...]
    _group: tuple[str, ...]
    _is_one_range: bool

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str], group: Sequence[str] = ()
    ) -> OrderedRows:
        """Range-partition ``df``. ``order`` must be unique within a group, and ``group`` columns must not be null."""
        partitioned = staged(
            df.repartitionByRange(*group, *order).withColumn(
                _RANGE, spark_partition_id()
            )
        )
        return cls(
            partitioned, tuple(order), tuple(group), len(partitioned.inputFiles()) == 1
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far, in no particular order."""
        return self._ranged.drop(_RANGE)

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        """Filter rows or add columns between running aggregates, without repartitioning."""
        return replace(self, _ranged=transform(self._ranged))

    def sum_before(self, name: str, value: Column) -> OrderedRows:
        """Add the sum of ``value`` over the group's preceding rows, or 0 for its first row."""
        return self._running(name, value, F.sum, _null_safe_add, asc)

    def count_before(self, name: str) -> OrderedRows:
        """Add the number of preceding rows in the group."""
        return self.sum_before(name, lit(1))

    def max_before(self, name: str, value: Column) -> OrderedRows:
        """Add the maximum ``value`` over the group's preceding rows, or null if there is none."""
        return self._running(name, value, F.max, greatest, asc)

    def min_after(self, name: str, value: Column) -> OrderedRows:
        """Add the minimum ``value`` over the group's following rows, or null if there is none."""
        return self._running(name, value, F.min, least, desc)

    def _running(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> OrderedRows:
        partition_key = [*self._group, _RANGE]
        if self._is_one_range:
            df = self._ranged.withColumn("_carried", lit(None))
        else:
            across_ranges = (
                Window.partitionBy(*self._group)
                .orderBy(direction(_RANGE))
                .rowsBetween(*_PRECEDING_ROWS)
            )
            totals = (
                self._groups_at_the_cuts()
                .groupBy(*partition_key)
                .agg(agg_func(value).alias("_total"))
            )
            prefix_totals = totals.select(
                *partition_key,
                agg_func(col("_total")).over(across_ranges).alias("_carried"),
            )
            df = self._ranged.join(broadcast(prefix_totals), partition_key, "left")

        within_range = (
            Window.partitionBy(*partition_key)
            .orderBy(*map(direction, self._order))
            .rowsBetween(*_PRECEDING_ROWS)
        )
        running = combine(col("_carried"), agg_func(value).over(within_range)).alias(
            name
        )
        return replace(self, _ranged=df.select(*self._ranged.columns, running))

    def _groups_at_the_cuts(self) -> DataFrame:
        """Return the rows of each partition's first and last group, the only two that can span partitions."""
        if not self._group:
            return self._ranged
        group = struct(*self._group)
        boundary_groups = self._ranged.groupBy(_RANGE).agg(
            array(F.min(group), F.max(group)).alias("ends")
        )
        boundary_groups = boundary_groups.select(_RANGE, inline("ends"))
        return self._ranged.join(
            broadcast(boundary_groups), boundary_groups.columns, "left_semi"
        )

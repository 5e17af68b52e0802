"""Ordered window functions that stay parallel on skewed data.

A window sends all rows of a key to one task, so ``apply_per_key`` splits the work into two paths.
Regular keys share a single shuffle and use standard windows, while hot keys are range-partitioned
into slices that are processed in parallel and then combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketlake.functions.numbers import count_where
from ticketlake.operators.skew import build_hot_key_filter, repartition_by_row_count
from ticketlake.session import materialise


@dataclass(frozen=True)
class Timeline:
    """Ordered window operations per key. The ``order`` columns must be unique within a key."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False

    def backwards(self) -> "Timeline":
        """Return a timeline with the sort order reversed."""
        return replace(self, descending=not self.descending)

    def within(self, *keys: str) -> "Timeline":
        """Return a timeline that is additionally partitioned by ``keys``."""
        return replace(self, keys=(*self.keys, *keys))

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for a key's first row."""
        return df.withColumn(output_col, F.lag(value).over(self._window(self.order)))

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for a key's last row."""
        return df.withColumn(output_col, F.lead(value).over(self._window(self.order)))

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the running sum of ``value``, including the current row."""
        return self._running(df, output_col, value, F.sum, _null_safe_add)

    def running_max(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the running maximum of ``value``, including the current row and ignoring nulls."""
        return self._running(df, output_col, value, F.max, F.greatest)

    def running_min(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the running minimum of ``value``, including the current row and ignoring nulls."""
        return self._running(df, output_col, value, F.min, F.least)

    def _running(self, df, output_col, value, agg_fn, combine_fn) -> DataFrame:
        running_window = self._window(self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(output_col, agg_fn(value).over(running_window))

    def _window(self, order_cols: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*self.keys).orderBy(*map(direction, order_cols))


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A ``Timeline`` that produces the same results but scales to keys of any size.

    Range partitioning splits the rows into balanced, ordered slices. Each slice is processed
    independently, then combined with a single carry-over value from the key's preceding slices.
    The number of slices scales with ``size``, the expected row count.
    """

    size: int = 0

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        sliced = self._slice(df)
        value_struct = F.struct(value.alias("value"))
        last_value = (F.min_by if self.descending else F.max_by)(
            value_struct, F.struct(*self.order)
        )
        with_carry = self._carry(
            sliced, last_value, F.lag("_summary").over(self._window(["_slice"]))
        )
        partial_results = self._per_slice().previous(
            with_carry, "_inside", value_struct
        )
        return self._finish(
            partial_results, output_col, F.coalesce("_inside", "_carried")["value"]
        )

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        return self.backwards().previous(df, output_col, value)

    def _running(self, df, output_col, value, agg_fn, combine_fn) -> DataFrame:
        sliced = self._slice(df)
        preceding_window = self._window(["_slice"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_carry = self._carry(
            sliced, agg_fn(value), agg_fn("_summary").over(preceding_window)
        )
        partial_results = self._per_slice()._running(
            with_carry, "_inside", value, agg_fn, combine_fn
        )
        return self._finish(
            partial_results, output_col, combine_fn(F.col("_inside"), F.col("_carried"))
        )

    def _slice(self, df: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so materialise the slice IDs to keep them stable.
        # Later steps of the same transformation reuse them.
        if "_slice" not in df.columns:
            partitioned = repartition_by_row_count(
                df, [*self.keys, *self.order], self.size, by_range=True
            )
            df = partitioned.withColumn("_slice", F.spark_partition_id())
        return materialise(df)

    def _per_slice(self) -> Timeline:
        return Timeline((*self.keys, "_slice"), self.order, self.descending)

    def _carry(
        self, sliced: DataFrame, slice_agg: Column, carried: Column
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        carry_values = (
            sliced.groupBy(*slice_keys)
            .agg(slice_agg.alias("_summary"))
            .select(*slice_keys, carried.alias("_carried"))
        )
        return repartition_by_row_count(sliced, slice_keys, self.size).join(
            carry_values, slice_keys
        )

    @staticmethod
    def _finish(df: DataFrame, output_col: str, result: Column) -> DataFrame:
        return df.withColumn(output_col, result).drop("_inside", "_carried")


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, timeline)`` to all keys. It must process each key independently.

    Keys must not be null. Regular keys are passed in already partitioned by key, so aggregations
    and windows in ``transform`` need no further shuffle. Hot keys are not repartitioned first, so
    map-side aggregation can collapse their duplicates before any shuffle. In both cases the number
    of tasks scales with the row count to keep per-task memory bounded.
    """
    keys, order_cols = tuple(keys), tuple(order_cols)
    is_hot = build_hot_key_filter(df, keys)
    if is_hot is None:
        return transform(
            repartition_by_row_count(df, keys, df.count()), Timeline(keys, order_cols)
        )
    regular_count, hot_count = df.agg(count_where(~is_hot), count_where(is_hot)).first()
    regular_result = transform(
        repartition_by_row_count(df.filter(~is_hot), keys, regular_count),
        Timeline(keys, order_cols),
    )
    hot_result = transform(
        df.filter(is_hot), SlicedTimeline(keys, order_cols, size=hot_count)
    )
    return regular_result.unionByName(hot_result.drop("_slice"))


def _null_safe_add(inside: Column, carried: Column) -> Column:
    return F.coalesce(inside + carried, inside, carried)

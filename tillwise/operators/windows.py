"""Window functions over groups of any size, including the whole table.

A standard window processes each group in a single task. This module first range-partitions large groups
into slices. Each function is evaluated within a slice, then combined with one-row summaries of the other
slices. There is one summary per shuffle partition, plus one per large group, so the summaries can be
broadcast regardless of data size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.numbers import zero_if_null
from tillwise.functions.ordering import SortOrder, sort_key
from tillwise.operators.skew import HotKeys, is_hot_key, with_row_id
from tillwise.storage import materialized

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed for per-slice evaluation.

    Attributes:
        within: Evaluates the function over the rows of one slice.
        summary: Aggregates a slice to a single value, given the sort key.
        across: Computes the other slices' contribution, given the summaries and a window over them.
        combine: Merges ``within`` and ``across`` into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> WindowFunction:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*CUMULATIVE_FRAME)),
        summary=lambda key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
        combine=lambda local_sum, other_sum: local_sum + zero_if_null(other_sum),
    )


def row_number() -> WindowFunction:
    """Compute the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> WindowFunction:
    """Compute the sum of a non-null value over the whole group."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*UNBOUNDED_FRAME)),
        summary=lambda key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*UNBOUNDED_FRAME)
        )
        - summary,
        combine=lambda local_sum, other_sum: local_sum + zero_if_null(other_sum),
    )


def lag_value(value: Column) -> WindowFunction:
    """Get the value from the previous row. Nullable values must be wrapped in a struct."""
    return WindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=lambda key: F.max_by(value, key),
        across=lambda summary, window: F.lag(summary).over(window),
    )


def lead_value(value: Column) -> WindowFunction:
    """Get the value from the next row. Nullable values must be wrapped in a struct."""
    return WindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda key: F.min_by(value, key),
        across=lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(value: Column) -> WindowFunction:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(*CUMULATIVE_FRAME)
        ),
        summary=lambda key: F.max_by(value, F.when(value.isNotNull(), key)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A DataFrame windowed by ``Window.partitionBy(*by).orderBy(*order)``. Create with ``over`` or ``per_key``.

    Rows in sliced groups have a ``_slice`` ID; the column is null or absent for other rows.
    """

    sliced: DataFrame
    by: Sequence[str]
    order: SortOrder

    @classmethod
    def over(
        cls, df: DataFrame, order: SortOrder, by: Sequence[str] = ()
    ) -> "SlicedWindow":
        """Create a window over the whole table or a few non-null groups, all sliced. ``order`` must have few ties."""
        return cls(_assign_range_slices(df, [*by, *order]), by, order)

    @classmethod
    def per_key(
        cls, df: DataFrame, key: str, order: SortOrder, hot_keys: HotKeys
    ) -> "SlicedWindow":
        """Create a window over any number of groups, slicing only ``hot_keys``. Tied rows may span slices."""
        if not hot_keys:
            return cls(df, [key], order)
        is_hot = is_hot_key(key, hot_keys)
        hot_df = _assign_range_slices(
            with_row_id(df.where(is_hot), F.lit(True)), [key, *order, "_serial"]
        )
        return cls(
            hot_df.unionByName(df.where(~is_hot), allowMissingColumns=True),
            [key],
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the window columns added so far, without ``_slice``."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> "SlicedWindow":
        """Filter the rows for subsequent window functions without recomputing the slices."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **functions: WindowFunction) -> "SlicedWindow":
        """Add one column for each named window function."""
        is_sliced = "_slice" in self.sliced.columns
        partition_cols = [*self.by, "_slice"] if is_sliced else list(self.by)
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: function.within(window) for name, function in functions.items()}
        )
        if is_sliced:
            result_cols = [
                function.combine(F.col(name), F.col(f"_others_{name}")).alias(name)
                for name, function in functions.items()
            ]
            df = df.join(
                F.broadcast(self._contributions(functions)), partition_cols, "left"
            )
            df = df.select(*self.sliced.columns, *result_cols)
        return replace(self, sliced=df)

    def _contributions(self, functions: dict[str, WindowFunction]) -> DataFrame:
        """Return one row per group and slice with the other slices' contribution to each function."""
        key = sort_key(self.order)
        window = Window.partitionBy(*self.by).orderBy("_slice")
        summaries = [
            function.summary(key).alias(name) for name, function in functions.items()
        ]
        contributions = [
            function.across(F.col(name), window).alias(f"_others_{name}")
            for name, function in functions.items()
        ]
        sliced_df = self.sliced.where("_slice IS NOT NULL")
        return (
            sliced_df.groupBy(*self.by, "_slice")
            .agg(*summaries)
            .select(*self.by, "_slice", *contributions)
        )


def _assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``_slice``, a range partition ID that is non-decreasing in sort order.

    Spark resamples the range boundaries on every evaluation, so the result is materialized before reuse.
    """
    return materialized(
        df.repartitionByRange(*order)
        .drop("_serial")
        .withColumn("_slice", F.spark_partition_id())
    )

"""Point-in-time aggregates for multiple cutoffs, computed in a single pass over the history."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import moment


def aggregate_at_cutoffs(
    df: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[datetime],
    build_aggs: Callable[[datetime], list[Column]],
) -> DataFrame:
    """Return one row per key and ``cutoff`` with the aggregates from ``build_aggs(cutoff)``.

    All cutoffs are computed in one aggregation and then exploded into rows, which avoids scanning
    and shuffling the history once per cutoff.
    """
    snapshots = [
        F.struct(moment(cutoff).alias("cutoff"), *build_aggs(cutoff))
        for cutoff in cutoffs
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*snapshots).alias("_snapshots"))
        .select(*keys, F.inline("_snapshots"))
    )

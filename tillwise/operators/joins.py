"""Joins that handle data skew from hot keys or heavily duplicated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.skew import HotKeys, find_hot_keys, salt_count, with_row_id
from tillwise.operators.windows import SlicedWindow, last_non_null
from tillwise.session import fits_broadcast


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table of any size that has few rows per key.

    Spark broadcasts ``lookup_df`` if it is within the broadcast threshold, so skew has no effect. Above the
    threshold the join shuffles, and the hot keys are salted. If ``df`` is expensive to compute, pass the
    ``source`` that its keys come from, and the hot keys are sampled there instead.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    return salted_join(
        df, lookup_df, key, how, find_hot_keys(df if source is None else source, key)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot_left: HotKeys,
    hot_right: HotKeys | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the rows of each hot key and replicating their matches on the other side.

    Replicating rows of ``left`` is only correct in an inner join, so other join types reject ``hot_right``.
    If ``num_partitions`` is set, both sides are repartitioned to that count, which Spark does not coalesce.
    """

    def join(left_df: DataFrame, right_df: DataFrame, keys: list[str]) -> DataFrame:
        if num_partitions:
            left_df = left_df.repartition(num_partitions, *keys)
            right_df = right_df.repartition(num_partitions, *keys)
        return left_df.join(right_df, keys, how)

    hot_right = hot_right or {}
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        hot_right and how != "inner"
    ):
        raise ValueError(f"A {how} join would repeat the rows that salting copies")
    if not hot_left and not hot_right:
        return join(left, right, [key])
    spread_right = {
        value: num_salts
        for value, num_salts in hot_right.items()
        if num_salts > hot_left.get(value, 0)
    }
    spread_left = {
        value: num_salts
        for value, num_salts in hot_left.items()
        if value not in spread_right
    }
    salted_left = _add_salt(left, key, spread=spread_left, copied=spread_right)
    salted_right = _add_salt(right, key, spread=spread_right, copied=spread_left)
    return join(salted_left, salted_right, [key, "_salt"]).drop("_salt")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add to each event the ``value_columns`` of its key's latest version at or before the event time.

    ``versions`` has one row per key and time; a null time means "valid from the beginning". Both sides are
    unioned into one timeline, so the cost scales with the number of rows, not of event-version pairs.
    """
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        versions.select(
            key,
            F.col(version_time).alias(event_time),
            F.lit(False).alias("_is_event"),
            F.struct(*value_columns).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    window = SlicedWindow.per_key(
        timeline, key, [event_time, "_is_event"], find_hot_keys(timeline, key)
    )
    forward_filled_df = window.with_columns(
        _in_force=last_non_null(F.col("_version"))
    ).rows
    return forward_filled_df.where("_is_event").select(*events.columns, "_in_force.*")


def _add_salt(df: DataFrame, key: str, spread: HotKeys, copied: HotKeys) -> DataFrame:
    """Add ``_salt``. Rows of ``spread`` keys are salted round-robin; rows of ``copied`` keys are repeated per salt."""
    if spread:
        numbered_df = with_row_id(
            df.withColumn("_salts", salt_count(key, spread)), F.col("_salts") > 1
        )
        salted_df = numbered_df.select(
            *df.columns, F.expr("int(_serial % _salts) AS _salt")
        )
    else:
        salted_df = df.withColumn("_salt", F.lit(0))
    if copied:
        last_salt = F.col("_salt") + salt_count(key, copied) - 1
        salted_df = salted_df.withColumn(
            "_salt", F.explode(F.sequence("_salt", last_salt))
        )
    return salted_df

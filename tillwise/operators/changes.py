"""Change data capture (CDC) feeds: ``change_id``, ``changed_at``, ``is_deleted`` and the full row after the change.

Changes may be late or duplicated. For each key, the one with the greatest (``changed_at``, ``change_id``) applies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_join

SEQUENCE_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each key, from a batch or streaming DataFrame.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_columns = [column for column in changes.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*SEQUENCE_COLUMNS)).alias(
        "latest"
    )
    return (
        changes.groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
        .select(*changes.columns)
    )


def get_unapplied_changes(
    changes: DataFrame, applied: DataFrame | None, key: str
) -> DataFrame:
    """Return the latest change for each key, unless that change or a newer one is already in ``applied``."""
    latest_changes = get_latest_changes(changes, key)
    if applied is None:
        return latest_changes
    applied_sequences = applied.select(
        key, F.struct(*SEQUENCE_COLUMNS).alias("_applied")
    )
    is_newer = F.col("_applied").isNull() | (
        F.struct(*SEQUENCE_COLUMNS) > F.col("_applied")
    )
    return (
        latest_changes.join(applied_sequences, key, "left")
        .where(is_newer)
        .select(*changes.columns)
    )


def apply_changes(df: DataFrame, latest_changes: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes to ``df``. Each change replaces or deletes all existing rows with its key."""
    unchanged_df = lookup_join(df, latest_changes.select(key), key, "left_anti").select(
        *df.columns
    )
    return unchanged_df.unionByName(
        latest_changes.where(~F.col("is_deleted")).select(*df.columns)
    )


def get_affected_rows(df: DataFrame, latest_changes: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``apply_changes`` would remove, together with those it would add."""
    removed_df = lookup_join(df, latest_changes.select(key), key, "left_semi")
    return removed_df.unionByName(
        latest_changes.where(~F.col("is_deleted")).select(*df.columns)
    )

"""Track which changes have already been applied to a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.operators.changes import get_unapplied_changes, get_affected_rows
from tillwise.operators.joins import lookup_join
from tillwise.sources.tables import Table
from tillwise.storage import materialized


class PendingChanges:
    """The records in a change feed that a job has not yet applied.

    The ``ledger`` stores the latest applied change per key, so feeds can arrive out of order or be
    replayed. Changes stay pending until the job calls ``mark_applied``.
    """

    def __init__(self, ledger: Table, change_feed: DataFrame, key: str):
        self._ledger = ledger
        self._key = key
        self._applied = ledger.read() if ledger.exists() else None
        self.changes = materialized(
            get_unapplied_changes(change_feed, self._applied, key)
        )

    def touched(self, base_df: DataFrame) -> DataFrame:
        """Return the original, current and pending row versions for every key with a pending change."""
        if self._applied is not None:
            base_df = base_df.unionByName(self._applied.select(*base_df.columns))
        return get_affected_rows(base_df, self.changes, self._key)

    def outcome(
        self, base_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``base_df`` merged with all applied and pending changes, filtered by ``filter_fn``.

        ``filter_fn`` must evaluate each row independently. It runs first, so only matching rows are joined to the ledger.
        """
        df = filter_fn(base_df)
        if self._applied is not None:
            # Materialize so the size is known; if it is small, the join avoids shuffling the ledger.
            df = materialized(df)
            overrides = self._applied.join(
                df.select(self._key).distinct(), self._key, "left_semi"
            )
            applied_upserts = filter_fn(
                self._applied.where("NOT is_deleted").select(*base_df.columns)
            )
            df = lookup_join(
                df, materialized(overrides.select(self._key)), self._key, "left_anti"
            ).unionByName(applied_upserts)
        unchanged_df = lookup_join(
            df, self.changes.select(self._key), self._key, "left_anti", source=base_df
        )
        pending_upserts = filter_fn(
            self.changes.where("NOT is_deleted").select(*base_df.columns)
        )
        return unchanged_df.unionByName(pending_upserts).select(*base_df.columns)

    def mark_applied(self) -> None:
        """Upsert the pending changes into the ledger."""
        self._ledger.upsert(self.changes, self._key)

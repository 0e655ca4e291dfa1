"""Order history for streams, clustered by order ID so that each batch can skip unrelated data."""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame

from tillwise.operators.joins import lookup_join
from tillwise.sources.tables import Table

IDS_PER_BLOCK = 64
# Batches that touch more blocks than this, such as backfills, fall back to a full table scan.
MAX_LISTED_BLOCKS = 100_000
MAX_CLUSTERS = 64

_BLOCK_COLUMN = "id_block"


class OrderHistory:
    """A table sorted by ``order_id`` block to support data skipping.

    Parquet prunes row groups by dictionary and pages by min/max statistics when filtering on blocks. An outlier ID,
    however large, therefore adds only one block to the scan, whereas it would make an ID range filter match everything.
    """

    def __init__(self, table: Table):
        self.table = table

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently."""
        self.table.append(_with_block(df), batch_id, sorted_by=_BLOCK_COLUMN)

    def read(self, like: DataFrame) -> DataFrame:
        """Return all rows, or an empty DataFrame with the schema of ``like`` before the first batch."""
        return self.table.read_or_empty(like.schema).drop(_BLOCK_COLUMN)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose ``order_id`` appears in ``batch_df``."""
        blocks_df = (
            _with_block(batch_df)
            .select(_BLOCK_COLUMN)
            .distinct()
            .limit(MAX_LISTED_BLOCKS + 1)
        )
        blocks = sorted(block for (block,) in blocks_df.collect())
        stored_df = self.table.read()
        pruned_df = (
            stored_df
            if len(blocks) > MAX_LISTED_BLOCKS
            else stored_df.where(_build_block_predicate(blocks))
        ).drop(_BLOCK_COLUMN)
        return lookup_join(
            pruned_df, batch_df.select("order_id").distinct(), "order_id", "left_semi"
        )


def _with_block(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"order_id DIV {IDS_PER_BLOCK} AS {_BLOCK_COLUMN}")


def _build_block_predicate(blocks: list[int]) -> str:
    """Build an OR of IN lists, split at the widest gaps because Parquet prunes pages only by each list's min/max."""
    split_indices = sorted(
        nlargest(
            MAX_CLUSTERS - 1,
            range(1, len(blocks)),
            key=lambda i: blocks[i] - blocks[i - 1],
        )
    )
    clusters = [
        blocks[start:end]
        for start, end in pairwise([0, *split_indices, len(blocks)])
        if start < end
    ]
    predicates = [
        f"{_BLOCK_COLUMN} IN ({', '.join(map(str, cluster))})" for cluster in clusters
    ]
    return " OR ".join(predicates) or "false"

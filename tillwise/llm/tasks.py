"""Running NumPy code inside Spark tasks, on portions of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import run_offsets
from tillwise.session import get_shuffle_partitions
from tillwise.shipping import ship_library

# Working arrays are many times the size of their text, so a task takes this much text at a time.
CHUNK_BYTES = 1 << 20

# Whole groups, one after the other, and the offsets at which they start.
GroupedBatch = tuple[pa.Table, np.ndarray]


def map_batches(
    work: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """A column that ``work`` computes from Arrow batches of other columns."""
    ship_library()
    return F.arrow_udf(work, result_type)(*columns)


def text_or_empty(text: Column | str) -> Column:
    """A text as tasks receive it: null is empty, and a broken UTF-8 sequence is U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def chunk_slices(texts: pa.Array, portion_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into consecutive runs of about ``portion_bytes``. A text is never cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(ends // portion_bytes).tolist())
    )


def map_texts(
    work: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *more: Column,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column that ``work`` computes from a portion of texts and the same rows of ``more`` columns."""
    has_more = bool(more)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if has_more else (batch,)
            for rows in chunk_slices(columns[0], portion_bytes):
                yield work(*(column[rows] for column in columns))

    apply.__name__ = work.__name__
    return map_batches(apply, result_type, text_or_empty(text), *more)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[Iterator[GroupedBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Bring rows with equal integer ``keys`` together, and let ``work`` go through them many groups at a time.

    Unlike ``applyInArrow`` this costs nothing per group. The caller must keep each group small enough for a task.
    """
    ship_library()
    together = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return together.mapInArrow(
        lambda batches: work(_iter_complete_groups(batches, keys)), schema
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[GroupedBatch]:
    """Hold back the last group of each batch, since the next batch may continue it."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        offsets = run_offsets(*(table[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets
            table = table[offsets[-1] :]
        held = [part for part in table.to_batches() if len(part)]
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.array([0, len(table)])

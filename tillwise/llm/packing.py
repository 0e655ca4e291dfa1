"""Pack documents into training sequences with few splits and little padding.

Tasks tokenize the documents and split them into pieces. A global bin-packing plan is built from the histogram of
piece lengths, which has at most ``capacity`` entries. Each piece is then assigned a slot in the plan by its rank
among pieces of the same length. The packing is as tight as if it had been computed on a single machine.
"""

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import list_array, lengths_to_offsets
from tillwise.llm.bin_packing import Bins, plan_bins
from tillwise.llm.byte_tokens import ByteTokenizer
from tillwise.llm.columns import unnest_columns, nest_columns
from tillwise.llm.tasks import map_texts
from tillwise.operators.windows import SlicedWindow, row_number
from tillwise.session import create_small_dataframe
from tillwise.storage import materialized

CAPACITY = 1024


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id, piece, start, length, ids_crc32`` and optional ``ids``.

    ``eos_id`` is appended to each document. Only documents longer than ``capacity`` tokens are split; every piece
    but the first is then full. The checksum is computed over the token ids as little-endian 32-bit integers.

    Null or empty text yields one piece containing only the EOS token, and text is never truncated. Rows with a
    null or duplicate id are processed like any other. Other columns are ignored; empty input gives empty output.
    """
    tokenizer = ByteTokenizer(tokenizer_path)
    eos = np.array([eos_id], "<u4")

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = [tokenizer.encode(text) for text in texts.to_pylist()]
        ids = np.concatenate(
            [part for document in encoded for part in (document, eos)], dtype="<u4"
        )
        num_full_pieces, remainders = np.divmod(
            [len(document) for document in encoded], capacity
        )
        doc_offsets = lengths_to_offsets(num_full_pieces + 1)
        lengths = np.full(doc_offsets[-1], capacity)
        lengths[doc_offsets[:-1]] = remainders + 1
        offsets = lengths_to_offsets(lengths)
        fields = {
            "start": offsets[:-1]
            - np.repeat(offsets[doc_offsets[:-1]], num_full_pieces + 1),
            "length": lengths,
            "ids_crc32": [crc32(piece) for piece in np.split(ids, offsets[1:-1])],
        } | ({"ids": list_array(ids.astype(np.int32), offsets)} if keep_ids else {})
        return list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), doc_offsets
        )

    piece_schema = "start: long, length: long, ids_crc32: long" + (
        ", ids: array<int>" if keep_ids else ""
    )
    pieces = map_texts(
        tokenize_and_split, f"array<struct<{piece_schema}>>", text_column
    )
    # With an inner explode, Spark could infer a filter for empty arrays and run the tokenizer UDF twice.
    exploded = docs.select(
        F.col(id_column).alias("doc_id"),
        F.posexplode_outer(pieces).alias("piece", "fields"),
    )
    return exploded.select("doc_id", "piece", "fields.*")


def with_sequence_positions(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack rows by ``length``, adding each row's ``sequence_id`` and its ``offset`` in that sequence, without gaps.

    Rows of equal length are ordered by a hash of ``key_columns``, which randomizes the corpus order independently
    of partitioning. Duplicate rows each get their own slot. Rows whose length is null or outside 1 to ``capacity``
    get nulls. Existing columns with the output names are replaced and all others are preserved.
    """
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    keys = {
        "length": length,
        "draw": F.xxhash64(*key_columns),
        "serial": F.monotonically_increasing_id(),
    }
    keyed_df = materialized(nest_columns(pieces, **keys))
    histogram = dict(keyed_df.where("length > 0").groupBy("length").count().collect())
    # The plan has only a few rows per length, regardless of data volume.
    schema = "size long, first_rank long, last_rank long, each long, first_sequence long, first_offset long"
    plan = create_small_dataframe(
        pieces.sparkSession, _iter_slots(plan_bins(histogram, capacity)), schema
    )

    ranked = (
        SlicedWindow.over(keyed_df, ["draw", "serial"], by=["length"])
        .with_columns(rank=row_number())
        .rows
    )
    joined = ranked.join(
        F.broadcast(plan),
        F.expr("length = size AND rank BETWEEN first_rank AND last_rank"),
        "left",
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV each")
    return unnest_columns(
        joined,
        sequence_id=sequence_id,
        offset=F.expr("first_offset + (rank - first_rank) % each * size"),
    )


def sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Assemble each packed sequence's ``ids``, with its pieces' ``offsets`` and ``doc_ids`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped = assigned_pieces.groupBy("sequence_id").agg(parts)
    return grouped.selectExpr(
        "sequence_id",
        "flatten(parts.ids) ids",
        "parts.offset offsets",
        "parts.doc_id doc_ids",
    )


def _iter_slots(plan: Sequence[Bins]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, items per bin and start position for each item size in each run of identical bins."""
    assigned_counts, sequence_id = {}, 0
    for bins in plan:
        offset = 0
        for size, items_per_bin in bins.content:
            previous_count = assigned_counts.get(size, 0)
            assigned_counts[size] = previous_count + items_per_bin * bins.count
            yield size, previous_count + 1, assigned_counts[
                size
            ], items_per_bin, sequence_id, offset
            offset += items_per_bin * size
        sequence_id += bins.count

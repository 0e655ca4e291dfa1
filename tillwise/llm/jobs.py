"""Jobs that run the operators with production settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet. Each job processes its full
table and reports on every row. Large outputs such as token ids are reduced to digests for comparison between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.embedding_dedup import with_duplicate_groups
from tillwise.llm.neighbours import NeighbourIndex
from tillwise.llm.packing import tokenize_into_pieces, with_sequence_positions
from tillwise.llm.personal_data import find_pii_spans
from tillwise.llm.piece_codec import PieceCodec
from tillwise.llm.quality import QualityModel
from tillwise.llm.sharding import with_shards
from tillwise.llm.simhash import near_duplicate_groups
from tillwise.llm.toxicity import ToxicityModel
from tillwise.llm.url_filter import with_verdicts

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 24
# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8
QUERY_STRIDE = 100
GOOD_QUALITY = 0.7
# PII types that get their own count column.
BASE_KINDS = ("email", "ip", "card", "phone")
# URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    codec = PieceCodec(_tokenizer_file(PIECE_MODEL, tokenizer_dir))
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the email, IP, card and phone spans."""
    pii_spans = read_table(spark, data_dir, "documents").select(
        "doc_id", find_pii_spans("text").alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    digest = F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256)
    return pii_spans.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full table for the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = NeighbourIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0)
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes across 24 shards and co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = with_shards(records, SHARDS, F.col("size"), group_column="text_hash")
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, toxicity probability, grade and ``toxic`` flag (grade above 0)."""
    prediction = fit_toxicity(spark, data_dir).assess("text").alias("assessed")
    graded = read_table(spark, data_dir, "documents").select("doc_id", prediction)
    return graded.selectExpr("doc_id", "assessed.*", "assessed.grade > 0 AS toxic")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Pages that match no rule are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    verdicts = with_verdicts(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "id AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count (cosine similarity >= 0.9), group id and ``kept`` flag."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return with_duplicate_groups(embeddings).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out of training."""
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id",
        is_held_out().alias("held_out"),
        fit_quality_score(spark, data_dir).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split whose quality labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in the data directory."""
    return ToxicityModel.fit(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def fit_quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Fit a quality model on the training split and return an expression that scores the ``text`` column.

    The only metadata feature is the text size bucket. Language and source are excluded so that neither is penalized.
    """
    size_bucket = [F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))]
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    model = QualityModel.fit(
        read_table(spark, data_dir, "documents"), train_labels, metadata=size_bucket
    )
    return model.score("text", size_bucket)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their positions and checksums instead of token ids."""
    return with_sequence_positions(
        tokenize_into_pieces(
            docs,
            _tokenizer_file(BYTE_VOCABULARY, tokenizer_dir),
            END_ID,
            keep_ids=False,
        )
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


JOBS_BY_SUBJECT = {
    "Filtering": (toxicity_grades, quality_scores, url_verdicts, personal_data_report),
    "Similarity": (simhash_groups, embedding_duplicates, nearest_embeddings),
    "Training files": (sentencepiece_round_trip, packed_pieces, document_shards),
}

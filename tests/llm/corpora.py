"""Synthetic texts and tables. All words, insults and personal data are made up for the tests."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import create_small_dataframe

SYLLABLES = "ba ke li mo nu ra se ti vo zu an el or".split()
WORDS = [
    first + second + third
    for first in SYLLABLES
    for second in ["", *SYLLABLES]
    for third in ("", "n", "ssé")
]
# Names the operators use for intermediate and output columns, plus one that needs quoting.
INSULTS = ["grobnik", "wuxxle", "drapfy", "kwyjor", "phlegz"]
CONFLICTING_COLUMNS = "row id size group range serial part root fingerprint rank length draw label keys listed vector a.b".split()


def prose(chance: random.Random, words: int) -> str:
    """Generate sentences of random synthetic words."""
    tokens = chance.choices(WORDS, k=words)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def insert_insults(chance: random.Random, text: str, num_insults: int) -> str:
    """Insert distinct insults at random positions in the text."""
    words = text.split(" ")
    for insult in chance.sample(INSULTS, num_insults):
        words.insert(chance.randrange(len(words) + 1), insult)
    return " ".join(words)


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text: all-caps exclamations, symbol noise or a single repeated word."""
    tokens = prose(chance, words).split()
    return chance.choice(
        ["!! ".join(tokens).upper(), "### ".join(tokens), " ".join(tokens[:1] * words)]
    )


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS``, filled with its own name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def column_values(df: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return (
        df.select("doc_id", column.alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def odd_corpus() -> dict[str, pa.Table]:
    """Build the edge-case corpus.

    Documents 0-299 are labelled: IDs ending in 0 are toxic and IDs ending in 1 are low quality.
    Edge-case document IDs start at 1000.
    """
    rng = random.Random(1)
    texts = [
        (junk if doc_id % 10 == 1 else prose)(rng, rng.randint(30, 200))
        for doc_id in range(300)
    ]
    docs = [
        (doc_id, text if doc_id % 10 else insert_insults(rng, text, 3))
        for doc_id, text in enumerate(texts)
    ]
    long_text = prose(rng, 3000)
    docs += [
        (1000, None),
        (1001, ""),
        (1002, prose(rng, 200_000)),
        (1003, long_text),
        (1004, long_text + " Ba."),
    ]
    docs += [(1005, texts[2]), docs[3], docs[3], (None, prose(rng, 80)), (None, None)]
    docs += [
        (1006, prose(rng, 120) + " Ba ana@example.com ke."),
        (1007, insert_insults(rng, prose(rng, 900), 3)),
    ]
    labels = [
        (doc_id, int(doc_id % 10 != 1), int(doc_id % 10 == 0)) for doc_id in range(300)
    ]
    labels += [labels[0], (None, 0, 1), (1000, None, None), (77_777, 1, 0)]
    vectors = list(enumerate(np.random.default_rng(1).normal(size=(250, 8)).tolist()))
    vectors += [
        vectors[5],
        (None, vectors[6][1]),
        (300, None),
        (400, [0.0] * 8),
        (500, [None] * 8),
        (600, [1.0]),
    ]
    pages = [
        (1, "http://a.example.org/es/1"),
        (1, "http://a.example.org/es/1"),
        (2, None),
        (None, "x"),
        (3, ""),
    ]

    def build_table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
        columns = {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(types.items(), zip(*rows))
        }
        return pa.table(
            columns
            | {name: pa.array([name] * len(rows)) for name in CONFLICTING_COLUMNS}
        )

    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    documents = [
        (doc_id, body, None, "web", body and len(body) or None) for doc_id, body in docs
    ]
    return {
        "documents": build_table(
            documents,
            doc_id=int64,
            text=string,
            lang=string,
            source=string,
            n_chars=int64,
        ),
        "labels": build_table(labels, doc_id=int64, quality=int32, toxic=int32),
        "embeddings": build_table(
            vectors, vec_id=int64, embedding=pa.list_(pa.float32())
        ),
        "pages": build_table(pages, page_id=int64, url=string),
    }


def write_corpus(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to a Parquet file and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)

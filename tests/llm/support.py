"""Synthetic corpus builders and pure Python reference implementations shared across tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "id",
    "version",
    "node",
    "size",
    "_result",
    "_key_0",
    "_lane",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "Ünï ▁ code 😀\x00\r\nnext\x0bword joined",
    "<s> <0x41> </s>",
]
INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0]]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    """Generate ``n_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_changes: int) -> str:
    """Return ``text`` with ``n_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing fields with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows: Iterable[tuple]):
    """Build a three-partition documents DataFrame, with each of :data:`COLLIDING_COLUMNS` set to its own name."""
    corpus = table(DOCUMENTS_SCHEMA, rows)
    for name in COLLIDING_COLUMNS:
        corpus = corpus.append_column(name, pa.array([name] * len(corpus), pa.string()))
    return spark.createDataFrame(corpus).repartition(3)


def collect_by_doc_id(df) -> dict:
    """Collect rows keyed by ``doc_id``, asserting that :data:`COLLIDING_COLUMNS` are preserved."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return {row["doc_id"]: row for row in rows}


def write_corpus(data_dir: Path, docs=(), embeddings=(), labels=()) -> str:
    for name, schema, rows in ("documents", DOCUMENTS_SCHEMA, docs), (
        "embeddings",
        EMBEDDINGS_SCHEMA,
        embeddings,
    ):
        pq.write_table(table(schema, rows), data_dir / f"{name}.parquet")
    pq.write_table(table(LABELS_SCHEMA, labels), data_dir / "labels.parquet")
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in "documents", "embeddings":
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return sorted(connection.sql(query).fetchall())


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}

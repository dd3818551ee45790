"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.sources.tables import create_local_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row start length path spans score rate copies digest leader parent serial hub host
              turns paths layout rule label norm vector _salt _bucket""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É\u00a0é 😀 \x00 \u2003",
    "a " * 3000,
    "x" * 70000,
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    rows = create_local_table(spark, rows, schema).coalesce(3)
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        }
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id BIGINT, text STRING")


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def random_words(rng: random.Random, n: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" * rng.choice((1, 1, 3)) for _ in range(n)]


def apply_random_edits(rng: random.Random, words: Sequence[str], n_edits: int) -> str:
    edited = list(words)
    for idx in rng.sample(range(len(words)), n_edits):
        edited[idx] = f"e{rng.randrange(10**6)}"
    return " ".join(edited)


def folder(dataset: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def read_stored_rows(dataset: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{folder(dataset)}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    edges = list(edges)
    components = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components

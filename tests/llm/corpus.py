"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import frame

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "12 345 ... ?!",
    "\x00nul\x00 \x1f\x7f",
    "Ünï cödé İK ſ 漢字 🙂🙂 é end",
    "a" * 1500,
    "ha " * 700,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po an el"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_texts_df(spark: SparkSession, texts) -> DataFrame:
    """Create a multi-partition DataFrame of ``texts`` with sequential ids starting at 0."""
    return frame(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def write_tables(folder: str, **tables: list[tuple]) -> str:
    """Write all four corpus tables. Omitted tables are empty and missing columns are null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder, f"{name}.parquet")
        )
    return folder


def stored(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in table.sort_by(columns[0]).to_pylist()]


def components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parents[max_root] = min_root
    return {node: find_root(node) for node in ids}

"""Helpers for building small synthetic corpora from random syllables."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba do fi gu ka le mo ni po ra su te vi wo zé üx".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "one",
    "\0",
    "ΟΔΟΣ İstanbul ǅ é ́",
    "漢字 😀 a b",
    "x" * 5000,
]


def words(rng: Random, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def random_text(rng: Random, word_count: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(rng, word_count, syllables))


def substitute_words(
    rng: Random, original: list[str], positions: Iterable[int]
) -> list[str]:
    """Return a copy of ``original`` with random replacement words at the given positions."""
    positions = set(positions)
    return [
        f"new{rng.randrange(10**9)}" if position in positions else word
        for position, word in enumerate(original)
    ]


def table(
    spark: SparkSession,
    schema_ddl: str,
    rows: Iterable[tuple],
    conflicting_columns: str = "",
) -> DataFrame:
    """Build a DataFrame with up to three partitions and a dummy column for each name in ``conflicting_columns``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.coalesce(3).select(
        "*",
        *[
            create_map(lit(1), lit(2)).alias(name)
            for name in conflicting_columns.split()
        ],
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], conflicting_columns: str = ""
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows, conflicting_columns)

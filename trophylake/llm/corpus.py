"""Helpers for reading corpus tables and for filtering and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    struct,
)

from trophylake.llm.tasks import limit_arrow_batch_size
from trophylake.operators.skew import materialize_and_join, broadcast_or_salted_join
from trophylake.sources.storage import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select only the id and text columns, so other columns cannot collide with a text operator's own."""
    limit_arrow_batch_size(df.sparkSession)
    return df.select(col(key).cast("long").alias(key), text_or_empty().alias("text"))


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so any tool can reproduce it. Returns null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose key is in the single-column ``excluded_keys``. Keeps all columns and rows with null keys."""
    return materialize_and_join(
        _to_keyed_rows(df, key),
        excluded_keys.toDF("key").distinct(),
        ["key"],
        "left_anti",
    ).select("row.*")


def deduplicate_documents(
    documents: DataFrame, ids: DataFrame, per_text: bool = False
) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last, or by id and text if ``per_text`` is set.

    Rows with null ids are all kept. ``ids`` holds the ``doc_id`` of every row and should be cheap to
    read; it is used to limit the aggregation to rows with duplicate ids.
    """
    id_counts = ids.groupBy(col("doc_id").alias("key")).count()
    duplicate_ids = materialize(
        id_counts.filter(col("key").isNotNull() & (col("count") > 1)).select("key")
    )
    if duplicate_ids.isEmpty():
        return documents
    keyed_rows = _to_keyed_rows(documents, col("doc_id"))
    text = text_or_empty("row.text")
    duplicate_groups = broadcast_or_salted_join(
        keyed_rows, duplicate_ids, ["key"], "left_semi"
    ).groupBy("key", *[md5(text)] * per_text)
    deduplicated = duplicate_groups.agg(max_by("row", text).alias("row")).select(
        "key", "row"
    )
    return (
        broadcast_or_salted_join(keyed_rows, duplicate_ids, ["key"], "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    return df.select(key.alias("key"), struct("*").alias("row"))

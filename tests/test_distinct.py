"""Tests for distinct row counts against a groupBy on all columns. The invalid UTF-8 is deliberate test data."""

import struct
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, timestamp_micros

from tests.support import assert_same_rows, collect_sorted_rows
from trophylake.operators.distinct import count_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_equality_matches_spark_group_by(spark):
    nans = struct.unpack(
        "2d", struct.pack("2Q", 0x7FF8000000000000, 0xFFF8000000000001)
    )
    texts = [
        None,
        b"",
        b"a",
        b"A",
        b"a ",
        b"a\0",
        "é".encode(),
        "é".encode(),
        b"\xfe",
        b"\xff",
    ]
    rows = list(
        product([None, 0, 1], texts, [None, 0.0, -0.0, *nans], [None, 0, 1, -(2**62)])
    )
    rows += rows[::3] + [(key, b"a", 1.0, 0) for key in range(2, 40)] * 2
    df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["key", "text", "number", "instant"])
    )
    df = df.withColumns(
        {"text": col("text").cast("string"), "instant": timestamp_micros("instant")}
    )

    grouped_df = df.groupBy(*df.columns).count()
    expected_df = grouped_df.groupBy("key").agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
    assert_same_rows(count_rows(df, "key"), expected_df)


def test_opposite_weights_cancel_across_partitions_within_hot_key(spark):
    def make_signed_df(start: int, end: int, sign: int, num_partitions: int):
        return spark.range(start, end, 1, num_partitions).select(
            least("id", lit(20)).alias("key"), "id", lit(sign)
        )

    df = (
        make_signed_df(0, 300, 1, 3)
        .union(make_signed_df(1, 299, -1, 5))
        .union(make_signed_df(400, 401, -1, 1))
        .toDF("key", "id", "sign")
    )
    assert collect_sorted_rows(count_rows(df, "key", "sign")) == [(0, 1, 1), (20, 0, 2)]

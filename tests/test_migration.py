"""Table migration tests: the shuffle cost of validation and profiling, and mismatch detection."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import count, count_distinct, lit, xxhash64

from tests.support import at, make_df, collect_sorted_rows
from trophylake import Warehouse
from trophylake.operators.distinct import count_rows
from trophylake.plans.migration import CopyMismatch, copy_table, table_profile
from trophylake.tables import BRONZE_ACHIEVEMENTS, BRONZE_PLAYER_COUNTS

FIRST = (1, "A", 5, at())
SECOND = (1, "", 7, at())


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        ):
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                # Spark may clean up an earlier shuffle at any moment.
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def test_validation_and_profiling_shuffle_size_is_close_to_table_size(
    spark, warehouse, tmp_path
):
    spark.range(0, 200_000, 1, 2).selectExpr(
        "id % 2000 AS appid",
        "concat('Game ', md5(string(id % 2000))) AS game_name",
        "concat('ACHIEVEMENT_', id) AS achievement_name",
        "pmod(xxhash64(id), 1000) / 10 AS percentage",
        "id % 2000 * 7 AS player_count",
        "timestamp_seconds(1736121600 + id % 4000) AS pulled_at",
    ).sortWithinPartitions(xxhash64("achievement_name")).write.parquet(
        str(tmp_path / "source")
    )
    source_df = spark.read.parquet(str(tmp_path / "source"))
    target = replace(warehouse, file_format="orc")
    profile = []
    source_bytes = sum(
        file.stat().st_size for file in (tmp_path / "source").glob("part-*")
    )

    validation_bytes = measure_shuffle_bytes(
        spark, lambda: copy_table(target, BRONZE_ACHIEVEMENTS, source_df)
    )
    profiling_bytes = measure_shuffle_bytes(
        spark,
        lambda: profile.extend(
            collect_sorted_rows(table_profile(target, BRONZE_ACHIEVEMENTS))
        ),
    )

    assert profile == [("bronze", "achievements", "orc", 200_000, 200_000, 2000)]
    # Validation reads the rows twice: once from the source and once from the copy.
    assert max(validation_bytes / 2, profiling_bytes) < 1.5 * source_bytes


def test_count_rows_shuffle_size_is_similar_when_sorted_by_percentage_or_game(spark):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "nullif(id % 1000, 0) AS appid",
        "concat('Game ', md5(string(id % 1000))) AS game_name",
        "pmod(xxhash64(id), 1000) / 10 AS percentage",
    )
    counts = []

    def measure_count_shuffle(*sort_columns: str) -> int:
        sorted_df = df.sortWithinPartitions(*sort_columns)
        return measure_shuffle_bytes(
            spark,
            lambda: counts.append(collect_sorted_rows(count_rows(sorted_df, "appid"))),
        )

    assert measure_count_shuffle("percentage") < 1.1 * measure_count_shuffle(
        "appid", "percentage"
    )
    assert (
        counts[0]
        == counts[1]
        == collect_sorted_rows(
            df.groupBy("appid").agg(count("*"), count_distinct("percentage"))
        )
    )


@pytest.mark.parametrize(
    ("written", "differing"),
    [
        ([FIRST, SECOND], 1),
        ([FIRST, SECOND, SECOND], 2),
        ([FIRST, FIRST, (1, None, 7, at())], 2),
        ([FIRST, (1, "A", 7, at()), (1, "", 5, at())], 4),
    ],
)
def test_invalid_copy_is_rejected_with_mismatched_row_count(
    spark, warehouse, written, differing
):
    mismatched_df = make_df(spark, BRONZE_PLAYER_COUNTS, written).withColumn(
        "segment", lit("migrated")
    )
    original_overwrite = Warehouse.overwrite
    with (
        patch.object(
            Warehouse,
            "overwrite",
            lambda self, table, _, check: original_overwrite(
                self, table, mismatched_df, check
            ),
        ),
        pytest.raises(CopyMismatch, match=f"^{differing} rows"),
    ):
        copy_table(
            warehouse,
            BRONZE_PLAYER_COUNTS,
            make_df(spark, BRONZE_PLAYER_COUNTS, [FIRST, FIRST, SECOND]),
        )
    assert not warehouse.exists(BRONZE_PLAYER_COUNTS)

"""Compact the small files produced by frequent appends into a few large files per week."""

import math
from collections import Counter
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, lit, map_from_arrays

from trophylake.functions.utc import utc_week
from trophylake.operators.skew import compute_salt
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS, Table

COMPACT_ROWS_PER_FILE = 2_000_000


class RowCountMismatch(RuntimeError):
    """Raised when compaction would change the row counts. The original table version remains current."""


def compact_by_week(
    warehouse: Warehouse,
    table: Table = BRONZE_ACHIEVEMENTS,
    rows_per_file: int = COMPACT_ROWS_PER_FILE,
) -> DataFrame:
    """Compact a bronze table into one ``segment`` partition per week of ``pulled_at``.

    Each week's file count scales with its row count, and each file is written by a separate task,
    so a skewed week does not cause a straggler. Run this between loads: a load that is rerun after
    compaction can no longer find its original segment to replace.

    Returns the ``describe_weekly_layout`` summary of the compacted table.
    """

    def read_with_week_segment() -> DataFrame:
        return warehouse.read(table).withColumn(
            "segment", _week_segment(utc_week("pulled_at"))
        )

    def validate_row_counts(compacted: DataFrame) -> None:
        nonlocal layout
        # Scan the new files once for both the validation and the result, which has one row per week.
        layout = warehouse.spark.createDataFrame(
            describe_weekly_layout(warehouse, table, compacted).toArrow()
        )
        actual_counts = dict(
            layout.select(_week_segment(col("week_start")), "row_count").collect()
        )
        # List the source files again to detect concurrent appends, and recount only if they changed.
        expected_counts = (
            row_counts
            if warehouse.holds(table, source)
            else _count_rows_per_segment(read_with_week_segment())
        )
        if expected_counts != actual_counts:
            raise RowCountMismatch(
                f"rows per week are {expected_counts} but would become {actual_counts}"
            )

    source, layout = read_with_week_segment(), None
    row_counts = _count_rows_per_segment(source)
    if not row_counts:
        return describe_weekly_layout(warehouse, table)
    file_counts = {
        week: math.ceil(count / rows_per_file) for week, count in row_counts.items()
    }
    file_offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    # Colocate the rows of each pull so that files compress well without a sort.
    file_no = _lookup_by_segment(file_offsets) + compute_salt(
        ["appid", "pulled_at"], _lookup_by_segment(file_counts)
    )
    repartitioned = source.withColumn("file_no", file_no).repartitionById(
        sum(file_counts.values()), "file_no"
    )
    replace(warehouse, rows_per_file=0).overwrite(
        table, repartitioned, validate_row_counts
    )
    return layout


def describe_weekly_layout(
    warehouse: Warehouse,
    table: Table = BRONZE_ACHIEVEMENTS,
    compacted: DataFrame | None = None,
) -> DataFrame:
    """Count the rows, distinct rows, games and data files per week of a stored bronze table.

    Pass ``compacted``, a version of the table with one segment per week, to describe it instead of
    the current version. Its partition paths identify each file's week, so it is scanned only once.
    """
    df = warehouse.read(table) if compacted is None else compacted
    week = utc_week("pulled_at").alias("week_start")
    weekly_stats = (
        df.groupBy(*table.names)
        .count()
        .groupBy(week)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            count_distinct("appid").alias("games"),
        )
    )
    if compacted is not None:
        files_per_segment = Counter(
            path.split("/")[-2].removeprefix("segment=")
            for path in compacted.inputFiles()
        )
        segment_stats = weekly_stats.withColumn(
            "segment", _week_segment(col("week_start"))
        )
        return segment_stats.select(
            *weekly_stats.columns,
            _lookup_by_segment(files_per_segment).cast("bigint").alias("file_count"),
        )
    file_counts = (
        df.select(week, "_metadata.file_path").distinct().groupBy("week_start").count()
    )
    return weekly_stats.join(
        file_counts.withColumnRenamed("count", "file_count"), "week_start"
    )


def _week_segment(week_start: Column) -> Column:
    return concat(lit("week-"), week_start.cast("string"))


def _lookup_by_segment(values_by_segment: dict[str, int]) -> Column:
    segments = lit(list(values_by_segment)).cast("array<string>")
    return map_from_arrays(segments, lit(list(values_by_segment.values())))[
        col("segment")
    ]


def _count_rows_per_segment(df: DataFrame) -> dict[str, int]:
    """Count the rows in each segment. Only one count per week is collected to the driver."""
    return dict(df.groupBy("segment").count().collect())

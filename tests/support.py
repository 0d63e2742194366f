"""Helpers for building small test tables and comparing results with reference SQL."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, udf

from trophylake.operators.skew import BROADCAST_ROWS_SETTING, ROWS_PER_TASK_SETTING
from trophylake.plans.run_metrics import RUN_METRICS
from trophylake.sources.inputs import get_input_name
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    CATALOG_PAGES,
    PLAYER_RESPONSES,
    Table,
)

INPUT_TABLES = (
    CATALOG_PAGES,
    PLAYER_RESPONSES,
    ACHIEVEMENT_RESPONSES,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    BRONZE_ACHIEVEMENTS,
)

# Forces small tables through the code paths for large, skewed data: salted shuffle joins and groups split into blocks.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK_SETTING: "12",
    BROADCAST_ROWS_SETTING: "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from Monday, 6 January 2025, 00:00 UTC."""
    return datetime(2025, 1, 6, tzinfo=timezone.utc) + timedelta(
        days=days, **timedelta_kwargs
    )


def call(
    call_id: int,
    appid: int,
    when: datetime,
    body: str | None,
    status: int | None = 200,
    caller_id: int = 1,
) -> tuple:
    return call_id, appid, caller_id, when, when + timedelta(seconds=5), status, body


def page(
    crawl_id: int, page_number: int, body: str | None, when: datetime | None = None
) -> tuple:
    when = when or at(60, minutes=page_number)
    return crawl_id, page_number, when, when + timedelta(seconds=5), body


def make_catalog_row(
    appid: int | None, name: str | None, when: datetime, **overrides: object
) -> tuple:
    values = {
        "appid": appid,
        "name": name,
        "catalog_page": 0,
        "pulled_at": when,
        **overrides,
    }
    return tuple(values.get(column) for column in BRONZE_CATALOG.names)


def make_achievement_rows(
    appid: int | None,
    percentages: Mapping,
    when: datetime | None = None,
    players: int = 5,
) -> list[tuple]:
    """Build one game's bronze rows from a mapping of achievement name to percentage."""
    return [
        (appid, f"Game {appid}", name, value, players, when or at())
        for name, value in percentages.items()
    ]


def count_body(count: object) -> str:
    return json.dumps({"response": {"player_count": count, "result": 1}})


def make_achievement_body(percentages: Mapping[str, object]) -> str:
    achievements = [
        {"name": name, "percent": percent} for name, percent in percentages.items()
    ]
    return json.dumps({"achievementpercentages": {"achievements": achievements}})


def make_catalog_page_body(names_by_appid: Mapping[int, str | None]) -> str:
    return json.dumps(
        {
            str(appid): {"appid": appid, "name": name}
            for appid, name in names_by_appid.items()
        }
    )


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[table.types[name]]) for name in table.names]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Iterable[tuple]]) -> str:
    """Write all six input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{get_input_name(table)}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                connection.read_parquet(str(file)).to_table(file.stem)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counting_reads(spark: SparkSession, table: Table) -> Iterator[Accumulator]:
    """Yield an accumulator that counts the rows tasks read from a table's directories in any warehouse."""
    rows_read = spark.sparkContext.accumulator(0)
    original_read_folder = Warehouse._read_folder
    count_row = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()

    def read_and_count(
        warehouse: Warehouse, requested_table: Table, folder: str
    ) -> DataFrame:
        df = original_read_folder(warehouse, requested_table, folder)
        return df.filter(count_row()) if requested_table == table else df

    with patch.object(Warehouse, "_read_folder", read_and_count):
        yield rows_read


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def get_metrics(warehouse: Warehouse, subject: str) -> dict[str, float | None]:
    """Return the run metrics recorded for a subject, keyed by metric name."""
    return {
        metric: value
        for _, row_subject, metric, value in collect_sorted_rows(
            warehouse.read(RUN_METRICS)
        )
        if row_subject == subject
    }


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition when all columns are computed."""
    partition_sizes = Counter(
        df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float error from summation order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)

    return [value_sort_key(value) for value in row]

"""Tests for warehouse tables, shared scratch storage and file formats."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import at, make_df, collect_sorted_rows
from trophylake.sources.csv_files import read_csv, write_csv
from trophylake.sources.inputs import read_input
from trophylake.sources.response_files import CORRUPT_LINES, load_response_files
from trophylake.sources.storage import (
    CHECKPOINT_SETTING,
    materialize,
    path_exists,
    delete_materialized,
    create_scratch_folder,
)
from trophylake.tables import BRONZE_PLAYER_COUNTS, PLAYER_RESPONSES, Table

NUMBERS = Table("silver", "numbers", "id bigint")
DAILY_NUMBERS = Table("silver", "daily_numbers", "id bigint", "day int")


def assert_table_contents(warehouse, table, expected):
    """Assert that the table has the expected rows when read from its files and through the catalog."""
    assert collect_sorted_rows(warehouse.read(table)) == expected
    assert (
        collect_sorted_rows(warehouse.spark.table(warehouse.catalog_name(table)))
        == expected
    )


def test_append_keeps_existing_rows_and_overwrite_replaces_them(spark, warehouse):
    warehouse.append(NUMBERS, spark.range(1))
    warehouse.append(NUMBERS, spark.range(2))
    assert_table_contents(warehouse, NUMBERS, [(0,), (0,), (1,)])
    for start in (5, 6, 7):
        warehouse.overwrite(NUMBERS, spark.range(start, start + 1))
        assert_table_contents(warehouse, NUMBERS, [(start,)])


def test_catalog_resolves_relative_paths_with_special_characters(spark, warehouse):
    relative_warehouse = replace(
        warehouse, root=f"{os.path.relpath(warehouse.root)}/the team's lake"
    )
    relative_warehouse.overwrite(NUMBERS, spark.range(1))
    relative_warehouse.replace_partition(DAILY_NUMBERS, 1, spark.range(1))
    assert_table_contents(relative_warehouse, NUMBERS, [(0,)])
    assert_table_contents(relative_warehouse, DAILY_NUMBERS, [(0, 1)])


def test_rejects_catalog_name_conflict_before_writing(spark, warehouse, tmp_path):
    warehouse.overwrite(NUMBERS, spark.range(1))
    other_warehouse = replace(warehouse, root=str(tmp_path / "other"))
    for write in (other_warehouse.overwrite, other_warehouse.append):
        with pytest.raises(ValueError, match="schema prefix"):
            write(NUMBERS, spark.range(5))
    assert not other_warehouse.exists(NUMBERS)
    assert_table_contents(warehouse, NUMBERS, [(0,)])


def test_overwrite_can_read_from_target_table(spark, warehouse):
    warehouse.overwrite(NUMBERS, spark.range(2))
    for _ in range(2):
        warehouse.overwrite(
            NUMBERS, warehouse.read(NUMBERS).withColumn("id", col("id") + 10)
        )
    assert_table_contents(warehouse, NUMBERS, [(20,), (21,)])


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    warehouse.overwrite(NUMBERS, spark.range(2))
    failing_df = spark.range(9).withColumn(
        "id", when(col("id") < 8, col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        warehouse.overwrite(NUMBERS, failing_df)
    assert_table_contents(warehouse, NUMBERS, [(0,), (1,)])


def test_replace_partition_leaves_other_partitions_unchanged(spark, warehouse):
    warehouse.replace_partition(DAILY_NUMBERS, 1, spark.range(2))
    warehouse.replace_partition(DAILY_NUMBERS, 2, spark.range(1))
    assert_table_contents(warehouse, DAILY_NUMBERS, [(0, 1), (0, 2), (1, 1)])
    warehouse.replace_partition(DAILY_NUMBERS, 1, spark.range(7, 8))
    assert_table_contents(warehouse, DAILY_NUMBERS, [(0, 2), (7, 1)])


def test_replace_partition_preserves_rows_on_failure_and_clears_them_on_empty_input(
    spark, warehouse
):
    warehouse.replace_partition(DAILY_NUMBERS, 1, spark.range(2))
    failing_df = spark.range(9).withColumn(
        "id", when(col("id") < 8, col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace_partition(DAILY_NUMBERS, 1, failing_df)
    assert_table_contents(warehouse, DAILY_NUMBERS, [(0, 1), (1, 1)])
    warehouse.replace_partition(
        DAILY_NUMBERS, 1, warehouse.read(DAILY_NUMBERS).filter("id = 1")
    )
    assert_table_contents(warehouse, DAILY_NUMBERS, [(1, 1)])
    warehouse.replace_partition(DAILY_NUMBERS, 1, spark.range(0))
    assert_table_contents(warehouse, DAILY_NUMBERS, [])


def test_rejects_path_traversal_in_partition_value(spark, warehouse):
    with pytest.raises(ValueError, match="partition"):
        warehouse.replace_partition(DAILY_NUMBERS, "1/../..", spark.range(1))


def test_file_size_and_format_do_not_affect_table_contents(spark, warehouse):
    written_df = replace(warehouse, rows_per_file=2, file_format="orc").overwrite(
        NUMBERS, spark.range(0, 6, 1, 1)
    )
    assert [Path(file).suffix for file in written_df.inputFiles()] == [".orc"] * 3
    assert collect_sorted_rows(written_df) == collect_sorted_rows(spark.range(6))


def test_read_input_accepts_warehouse_root(spark, warehouse):
    rows = [(10, "Reef", 3, at())]
    with pytest.raises(FileNotFoundError):
        read_input(spark, warehouse.root, BRONZE_PLAYER_COUNTS)
    warehouse.append_partition(
        BRONZE_PLAYER_COUNTS, "first", make_df(spark, BRONZE_PLAYER_COUNTS, rows)
    )
    assert (
        collect_sorted_rows(read_input(spark, warehouse.root, BRONZE_PLAYER_COUNTS))
        == rows
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_delete_materialized_removes_only_intermediate_files(spark, warehouse):
    materialized_df = materialize(spark.range(3))
    table_df = warehouse.overwrite(NUMBERS, spark.range(3))
    files = [df.inputFiles()[0] for df in (materialized_df, table_df)]
    delete_materialized(materialized_df, table_df)
    assert [path_exists(spark, file) for file in files] == [False, True]


def test_read_input_accepts_catalog_tables_in_any_format(spark, warehouse):
    rows = [(10, "Reef", 3, at())]
    orc_warehouse = replace(warehouse, file_format="orc")
    orc_warehouse.append_partition(
        BRONZE_PLAYER_COUNTS, "first", make_df(spark, BRONZE_PLAYER_COUNTS, rows)
    )
    assert (
        collect_sorted_rows(
            read_input(
                spark, f"catalog:{warehouse.schema_prefix}", BRONZE_PLAYER_COUNTS
            )
        )
        == rows
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "rows")


def test_csv_round_trip_is_lossless(spark, tmp_path):
    table = Table("gold", "texts", "text string, number double, kind string")
    texts = [
        None,
        "",
        " ",
        '""',
        '"',
        "\\",
        '\\"',
        "007",
        "null",
        "#a",
        "a,b",
        " a\r\nb\r",
        "\n",
        "\0",
        "é" * 50_000,
    ]
    df = make_df(
        spark,
        table,
        [
            (text, number, "a")
            for text in texts
            for number in (None, 0.1 + 0.2, float("inf"))
        ],
    )
    export_dir = str(tmp_path / "export")
    write_csv(df.withColumn("kind", lit("earlier")), export_dir, "kind")
    write_csv(df, export_dir, "kind")
    assert collect_sorted_rows(
        read_csv(spark, export_dir, table.columns)
    ) == collect_sorted_rows(df)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1).withColumn("kind", lit("a")), str(tmp_path), "kind")
    assert (tmp_path / "notes.txt").exists()


def test_corrupt_lines_are_quarantined_verbatim_with_source_file(warehouse, tmp_path):
    fetched_at = at(microseconds=123_456)
    response = {
        "call_id": 1,
        "appid": 10,
        "caller_id": 2,
        "fetched_at": fetched_at.isoformat(),
        "body": 'é "a"\n',
    }
    valid_line = json.dumps(response)
    # Synthetic corrupt records: truncated, trailing characters, wrong field type, and not JSON.
    corrupt_lines = [
        valid_line[:-1],
        valid_line + "}",
        json.dumps({**response, "appid": "ten"}),
        "<html>",
    ]
    date_dir = tmp_path / "landed" / "2025-01-07"
    date_dir.mkdir(parents=True)
    (date_dir / "calls.jsonl").write_text(
        "\n".join([valid_line, *corrupt_lines, valid_line])
    )

    loaded_df = load_response_files(warehouse, str(date_dir.parent))

    assert collect_sorted_rows(loaded_df) == [
        (1, 10, 2, fetched_at, None, None, response["body"], date(2025, 1, 7))
    ]
    quarantined_rows = collect_sorted_rows(warehouse.read(CORRUPT_LINES))
    assert [(Path(file).name, line) for file, line, _ in quarantined_rows] == [
        ("calls.jsonl", x) for x in sorted(corrupt_lines)
    ]


def test_reloading_directory_appends_only_new_responses(warehouse, tmp_path):
    date_dir = tmp_path / "landed" / "2025-01-07"
    date_dir.mkdir(parents=True)
    for call_id in (1, 2):
        (date_dir / f"{call_id}.jsonl").write_text(
            json.dumps({"call_id": call_id, "appid": 10})
        )
        load_response_files(warehouse, str(date_dir.parent), "players")
    assert collect_sorted_rows(warehouse.read(PLAYER_RESPONSES).select("call_id")) == [
        (1,),
        (2,),
    ]

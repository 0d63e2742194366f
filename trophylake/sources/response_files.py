"""Ingest API responses landed as JSON Lines in daily subfolders whose names end in YYYY-MM-DD."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from trophylake.functions.json_text import parse_json_object
from trophylake.sources.storage import materialize
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import CALL_COLUMNS, RESPONSES_BY_ENDPOINT, Table

LOADED_CALLS = Table("landing", "calls_from_files", f"{CALL_COLUMNS}, landed_date date")
CORRUPT_LINES = Table(
    "quarantine", "damaged_lines", "file_name string, line string, landed_date date"
)


def read_response_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per line, with either the parsed ``call`` or the corrupt ``line`` and its ``file_name``.

    A line is corrupt unless it parses in full as a JSON object with the declared types and a ``call_id``.
    """
    call_schema = (
        "struct<"
        + ", ".join(": ".join(column.split()) for column in CALL_COLUMNS.split(","))
        + ">"
    )
    lines = spark.read.text(folder, recursiveFileLookup=True)
    parsed = lines.select(
        "value",
        "_metadata.file_path",
        parse_json_object(col("value"), call_schema).alias("call"),
    )
    is_corrupt = col("call.call_id").isNull()
    return parsed.select(
        when(~is_corrupt, col("call")).alias("call"),
        when(is_corrupt, col("value")).alias("line"),
        when(is_corrupt, col("file_path")).alias("file_name"),
        regexp_extract("file_path", r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1)
        .try_cast("date")
        .alias("landed_date"),
    )


def load_response_files(
    warehouse: Warehouse, folder: str, endpoint: str | None = None
) -> DataFrame:
    """Deduplicate and store the calls in a folder, quarantine corrupt lines, and return the stored calls.

    If ``endpoint`` is given, new calls are also appended to its response table for the bronze loads.
    """
    lines = materialize(read_response_lines(warehouse.spark, folder))
    warehouse.overwrite(CORRUPT_LINES, lines.filter(col("line").isNotNull()))
    calls = lines.filter(col("line").isNull()).select("call.*", "landed_date")
    loaded_calls = warehouse.overwrite(LOADED_CALLS, calls.dropDuplicates(["call_id"]))
    if endpoint:
        response_table = RESPONSES_BY_ENDPOINT[endpoint]
        warehouse.create(response_table)
        existing_call_ids = warehouse.read(response_table).select("call_id").distinct()
        warehouse.append(
            response_table, loaded_calls.join(existing_call_ids, "call_id", "left_anti")
        )
    return loaded_calls

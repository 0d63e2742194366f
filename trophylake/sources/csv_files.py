"""Read and write standard CSV (RFC 4180, UTF-8, with a header) with lossless round trips.

Nulls are written as empty fields and empty strings as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from trophylake.sources.storage import glob_names

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so limit their size.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, partition_by: str) -> None:
    """Overwrite a folder with CSV files partitioned by the given column.

    Raises ``FileExistsError`` without writing if the folder contains anything other than a previous export.
    """
    existing_names = glob_names(df.sparkSession, f"{folder}/*")
    if unexpected_names := [
        name
        for name in existing_names
        if not name.startswith((f"{partition_by}=", "_"))
    ]:
        raise FileExistsError(
            f"{folder} is not an earlier export: it holds {unexpected_names[0]}"
        )
    writer = df.write.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    writer.partitionBy(partition_by).mode("overwrite").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read files written by ``write_csv``, failing on malformed records."""
    # Spark reads any string equal to nullValue as null. By default that includes the quoted empty string.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    ).csv(folder, schema)

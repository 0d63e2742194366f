"""Helpers for appending a load to a bronze table and recording its data quality metrics."""

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation

from trophylake.plans.run_metrics import record_metrics
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import Table


@dataclass(frozen=True)
class LoadResult:
    """The rows a load appended, read back from the table, and counts of data quality issues in its input."""

    segment: str
    rows: DataFrame
    problems: dict[str, int]


def append_load(
    warehouse: Warehouse, table: Table, df: DataFrame, observation: Observation
) -> LoadResult:
    """Append rows to a bronze table as a new segment. ``observation`` is populated in the same pass as the write."""
    segment = f"load-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    written_rows = warehouse.append_partition(table, segment, df)
    result = LoadResult(segment, written_rows, observation.get)
    record_metrics(warehouse, f"{table.layer}.{table.name}", result.problems)
    return result

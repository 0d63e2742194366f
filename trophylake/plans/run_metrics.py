"""Job run metrics, such as rejected record counts or model error."""

import logging
from collections.abc import Mapping

from pyspark.sql.functions import create_map, current_timestamp, lit

from trophylake.sources.warehouse import Warehouse
from trophylake.tables import Table

log = logging.getLogger(__name__)

RUN_METRICS = Table(
    "ops",
    "run_metrics",
    "reported_at timestamp, subject string, metric string, value double",
)


def record_metrics(
    warehouse: Warehouse, subject: str, metrics: Mapping[str, float | None]
) -> None:
    """Log metrics and append them to ``ops.run_metrics`` for comparison across runs."""
    log.info(
        "%s: %s",
        subject,
        ", ".join(f"{metric} {value}" for metric, value in metrics.items()),
    )
    map_args = [
        expr
        for metric, value in metrics.items()
        for expr in (lit(metric), lit(value).cast("double"))
    ]
    rows = warehouse.spark.tvf.explode(create_map(*map_args)).toDF("metric", "value")
    warehouse.append(
        RUN_METRICS,
        rows.withColumns({"reported_at": current_timestamp(), "subject": lit(subject)}),
    )

"""Load achievements in checkpointed batches so that long runs can resume after an interruption."""

import logging
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from trophylake.plans.achievements import achievement_rows
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import (
    glob_names,
    materialize,
    delete_materialized,
    write_marker,
)
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_PLAYER_COUNTS,
    SILVER_ACHIEVEMENTS,
)

log = logging.getLogger(__name__)


class LoadStopped(Exception):
    """Raised to deliberately interrupt a batched load."""


def load_achievements_in_batches(
    warehouse: Warehouse,
    counts: DataFrame,
    calls: DataFrame,
    load_name: str,
    batches: int,
    after_write: Callable[[int], None] | None = None,
) -> list[int]:
    """Write the batches of a named load that have no completion marker, and return their batch numbers.

    Games are assigned to batches by a hash of ``appid``. Each batch replaces its own bronze partition, so
    a batch that was written but not marked complete is safe to rewrite. ``after_write`` is called with
    the batch number after the data is written and before the marker is.
    """
    warehouse.pin(f"load-{load_name}", batches=batches)
    progress_dir = warehouse.folder("_progress", load_name)
    markers = set(glob_names(warehouse.spark, f"{progress_dir}/*"))
    pending_batches = [
        batch for batch in range(1, batches + 1) if f"done-{batch}" not in markers
    ]
    if not pending_batches:
        return pending_batches
    # Materialize the inputs once, partitioned by batch, so that each batch reads only its own partition.
    batch_expr = (pmod(xxhash64("appid"), lit(batches)) + 1).cast("int")
    pending_inputs = [
        df.withColumn("batch", batch_expr).filter(col("batch").isin(pending_batches))
        for df in (counts, calls)
    ]
    staged_inputs = [materialize(df, "batch") for df in pending_inputs]
    try:
        for batch in pending_batches:
            batch_rows = achievement_rows(
                *[
                    df.filter(col("batch") == batch).drop("batch")
                    for df in staged_inputs
                ]
            )
            warehouse.replace_partition(
                BRONZE_ACHIEVEMENTS, f"{load_name}-{batch}", batch_rows
            )
            if after_write:
                after_write(batch)
            write_marker(warehouse.spark, f"{progress_dir}/done-{batch}")
            log.info("load %s: batch %d of %d is done", load_name, batch, batches)
    finally:
        delete_materialized(*staged_inputs)
    return pending_batches


def restart_achievement_ingest(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Simulate recovery of a batched achievement load in a scratch warehouse and return the final table.

    The load is interrupted in the worst-case state, with its second batch written but not marked complete.
    It is then resumed to completion and run once more to verify that a rerun writes nothing.
    """
    warehouse = Warehouse.scratch(spark)
    counts = read_input(spark, data_dir, BRONZE_PLAYER_COUNTS)
    calls = read_input(spark, data_dir, ACHIEVEMENT_RESPONSES)
    run_load = partial(
        load_achievements_in_batches, warehouse, counts, calls, "rehearsal", batches
    )

    def stop_after_second_batch(batch: int) -> None:
        if batch == 2:
            raise LoadStopped

    with suppress(LoadStopped):
        run_load(after_write=stop_after_second_batch)
    run_load()
    if rewritten_batches := run_load():
        raise RuntimeError(f"a start after the end wrote batches {rewritten_batches}")
    return warehouse.read(BRONZE_ACHIEVEMENTS).select(*SILVER_ACHIEVEMENTS.names)

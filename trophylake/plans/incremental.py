"""Incremental refresh of silver and the game summary, one load at a time.

Bronze is append-only, so a game that qualifies for silver stays qualified and silver is append-only
too. Every table here except the summary has one partition per load, which depends only on that load
and earlier ones. Replaying a load is therefore idempotent: it rewrites the same rows, or is a no-op
if the load's state has already been compacted.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl, regexp_extract

from trophylake.operators.latest import get_max_row_per_key
from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.plans.gold import (
    rank_games_by_completion,
    summarize_games,
    hardest_achievements,
)
from trophylake.plans.silver import filter_by_min_players
from trophylake.session import run_concurrently
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.journal import Journal
from trophylake.sources.storage import cached, path_exists, write_marker
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    ACHIEVEMENT_COLUMNS,
    BRONZE_ACHIEVEMENTS,
    GOLD_COMPLETION_FRIENDLY,
    GOLD_HARDEST,
    GOLD_SUMMARY,
    SILVER_ACHIEVEMENTS,
    Table,
)

_LOAD_PARTITION = "load_no int"
_INCREMENT_PREFIX = "increment-"

# Silver as written incrementally: each row also records the load it arrived in and the load that promoted it.
SILVER_BY_LOAD = replace(
    SILVER_ACHIEVEMENTS,
    columns=f"{ACHIEVEMENT_COLUMNS}, arrived_in int",
    partition=_LOAD_PARTITION,
)
REFRESHED_SUMMARY = Table(
    "ops", "refreshed_summary", f"{GOLD_SUMMARY.columns}, last_load int"
)

# Start timestamps of the second and third loads when stored history is replayed incrementally.
LOAD_STARTS = (
    datetime(2025, 2, 3, tzinfo=timezone.utc),
    datetime(2025, 2, 24, tzinfo=timezone.utc),
)


@dataclass(frozen=True)
class IncrementalSilverFilter:
    """Selects the rows to promote to silver in each load, without scanning the bronze history.

    State is kept in two small tables prefixed with ``name``: each game's running count of rows that
    meet the player threshold, and the pending rows received while a game was below ``min_achievements``.
    """

    warehouse: Warehouse
    name: str
    rule: SilverRule

    @property
    def tallies(self) -> Journal:
        columns = "appid bigint, before bigint, now bigint"
        return Journal(
            self.warehouse,
            Table("ops", f"{self.name}_tallies", columns, _LOAD_PARTITION),
        )

    @property
    def waiting(self) -> Journal:
        return Journal(
            self.warehouse,
            Table(
                "ops", f"{self.name}_waiting", SILVER_BY_LOAD.columns, _LOAD_PARTITION
            ),
        )

    def admit(
        self,
        load_no: int,
        batch: DataFrame,
        write_silver: Callable[[DataFrame], object],
    ) -> DataFrame:
        """Pass qualifying rows, tagged with their ``arrived_in`` load, to ``write_silver`` and return their game IDs."""
        min_achievements = self.rule.min_achievements
        incoming_rows = (
            filter_by_min_players(batch, self.rule)
            .withColumn("arrived_in", lit(load_no))
            .select(*SILVER_BY_LOAD.names)
        )
        with cached(incoming_rows.groupBy("appid").count()) as batch_counts:
            previous_counts = broadcast_or_salted_join(
                self.tallies.before(load_no), batch_counts, ["appid"], "left_semi"
            )
            previous_total = coalesce(F.max("now"), lit(0))
            counts_by_game = batch_counts.unionByName(
                previous_counts, allowMissingColumns=True
            ).groupBy("appid")
            updated_counts = counts_by_game.agg(
                previous_total.alias("before"),
                (previous_total + F.sum("count")).alias("now"),
            )
            qualified = self.tallies.write(load_no, updated_counts).filter(
                col("now") >= min_achievements
            )
        newly_qualified = qualified.filter(col("before") < min_achievements)
        released_rows = broadcast_or_salted_join(
            self.waiting.before(load_no), newly_qualified, ["appid"], "left_semi"
        )
        qualified_ids = qualified.select("appid")
        run_concurrently(
            self.warehouse.spark,
            lambda: write_silver(
                broadcast_or_salted_join(
                    incoming_rows, qualified_ids, ["appid"], "left_semi"
                ).unionByName(released_rows)
            ),
            lambda: self.waiting.write(
                load_no,
                broadcast_or_salted_join(
                    incoming_rows, qualified_ids, ["appid"], "left_anti"
                ),
            ),
        )
        return qualified_ids

    def fold(self, load_no: int) -> None:
        """Periodically compact the state to one running count per game and the rows that are still pending."""

        def filter_still_pending(df: DataFrame) -> DataFrame:
            below_threshold = self.tallies.before(load_no).filter(
                col("now") < self.rule.min_achievements
            )
            return df.join(below_threshold, "appid", "left_semi")

        self.tallies.fold(
            load_no, lambda counts: get_max_row_per_key(counts, ["appid"], ["now"])
        )
        self.waiting.fold(load_no, filter_still_pending)


def apply_load(
    warehouse: Warehouse,
    load_no: int,
    batch: DataFrame,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Append a load to bronze, update silver, and recompute the summary only for games with new silver rows.

    Loads are numbered from 1 in order of first arrival. If silver was not built by earlier loads,
    it is first backfilled from bronze, treating rows written by other jobs as load 0.
    Returns the stored summary.
    """
    silver_filter = IncrementalSilverFilter(warehouse, "refresh", rule)
    with _reset_if_source_or_rule_changed(silver_filter, "appended") as was_reset:
        if was_reset and warehouse.exists(BRONZE_ACHIEVEMENTS):
            bronze = warehouse.read(BRONZE_ACHIEVEMENTS)
            load_no_col = nvl(
                regexp_extract("segment", rf"^{_INCREMENT_PREFIX}(\d+)$", 1).try_cast(
                    "int"
                ),
                lit(0),
            )
            for (stored_load_no,) in sorted(
                bronze.select(load_no_col).distinct().collect()
            ):
                _refresh_silver_and_summary(
                    silver_filter,
                    stored_load_no,
                    bronze.filter(load_no_col == stored_load_no),
                )
    if silver_filter.tallies.is_folded(load_no):
        return warehouse.read(REFRESHED_SUMMARY)
    silver_filter.fold(load_no)
    return _refresh_silver_and_summary(
        silver_filter,
        load_no,
        warehouse.replace_partition(
            BRONZE_ACHIEVEMENTS, f"{_INCREMENT_PREFIX}{load_no}", batch
        ),
    )


def refresh_gold_incrementally(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
    load_starts: Sequence[datetime] = LOAD_STARTS,
) -> DataFrame:
    """Replay achievement history as incremental loads, refreshing silver and the summary after each.

    If the history is the warehouse's own bronze table, it is not appended again. The two sorted
    gold tables are rebuilt once, at the end.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    history = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    silver_filter = IncrementalSilverFilter(warehouse, "refresh", rule)
    is_in_bronze = warehouse.holds(BRONZE_ACHIEVEMENTS, history)
    for load_no, (start, end) in enumerate(
        pairwise([None, *load_starts, None]), start=1
    ):
        batch = history.filter(col("pulled_at") >= start) if start else history
        batch = batch.filter(col("pulled_at") < end) if end else batch
        if is_in_bronze:
            with _reset_if_source_or_rule_changed(
                silver_filter,
                f"{warehouse.generation(BRONZE_ACHIEVEMENTS)} {list(load_starts)}",
            ):
                _refresh_silver_and_summary(silver_filter, load_no, batch)
        else:
            apply_load(warehouse, load_no, batch, rule)
    summary = warehouse.read(REFRESHED_SUMMARY)
    run_concurrently(
        spark,
        lambda: warehouse.overwrite(
            GOLD_HARDEST, hardest_achievements(warehouse.read(SILVER_ACHIEVEMENTS))
        ),
        lambda: warehouse.overwrite(
            GOLD_COMPLETION_FRIENDLY, rank_games_by_completion(summary)
        ),
    )
    return summary.drop("player_count")


def _refresh_silver_and_summary(
    gate: IncrementalSilverFilter, load_no: int, batch: DataFrame
) -> DataFrame:
    warehouse = gate.warehouse
    affected_ids = gate.admit(
        load_no, batch, partial(warehouse.replace_partition, SILVER_BY_LOAD, load_no)
    )
    affected_silver = broadcast_or_salted_join(
        warehouse.read(SILVER_BY_LOAD), affected_ids, ["appid"], "left_semi"
    )
    recomputed_rows = summarize_games(
        affected_silver, F.max("arrived_in").alias("last_load")
    )
    unchanged_rows = broadcast_or_salted_join(
        warehouse.read(REFRESHED_SUMMARY), affected_ids, ["appid"], "left_anti"
    )
    summary = warehouse.overwrite(
        REFRESHED_SUMMARY, unchanged_rows.unionByName(recomputed_rows)
    )
    warehouse.overwrite(GOLD_SUMMARY, summary)
    return summary


@contextmanager
def _reset_if_source_or_rule_changed(
    gate: IncrementalSilverFilter, source: str
) -> Iterator[bool]:
    """Clear silver and its derived state unless it was built incrementally with the same source and rule.

    Yields whether the tables were cleared. On success, records the source and rule in a marker
    file in the silver directory. A full rebuild does not carry the marker over.
    """
    warehouse = gate.warehouse
    marker = f"_loads-{zlib.crc32(f'{source} {gate.rule}'.encode()):08x}"
    warehouse.create(SILVER_BY_LOAD)
    needs_reset = not path_exists(
        warehouse.spark, f"{warehouse.location(SILVER_BY_LOAD)}/{marker}"
    )
    if needs_reset:
        for table in (
            SILVER_BY_LOAD,
            REFRESHED_SUMMARY,
            gate.tallies.table,
            gate.waiting.table,
        ):
            warehouse.clear(table)
    yield needs_reset
    write_marker(warehouse.spark, f"{warehouse.location(SILVER_BY_LOAD)}/{marker}")

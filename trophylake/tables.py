"""Table definitions for the landing, bronze, silver and gold layers. Schemas are never inferred."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's layer, name and schema; ``columns`` and ``partition`` are DDL strings without nested types."""

    layer: str
    name: str
    columns: str
    partition: str | None = None

    @property
    def schema(self) -> str:
        """DDL for all stored columns, with the partition column last."""
        return f"{self.columns}, {self.partition}" if self.partition else self.columns

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type for all stored columns."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def partition_name(self) -> str | None:
        return self.partition.split()[0] if self.partition else None

    @property
    def names(self) -> list[str]:
        """Column names, excluding the partition column."""
        return [name for name in self.types if name != self.partition_name]


CALL_COLUMNS = (
    "call_id bigint, appid bigint, caller_id bigint, fetched_at timestamp, landed_at timestamp, "
    "http_status int, body string"
)
ACHIEVEMENT_COLUMNS = "appid bigint, game_name string, achievement_name string, percentage double, player_count bigint"

# Bronze tables have one partition per load, or one per week after compaction.
SEGMENT_PARTITION = "segment string"

CATALOG_PAGES = Table(
    "landing",
    "catalog_pages",
    "crawl_id bigint, page int, fetched_at timestamp, landed_at timestamp, body string",
)
PLAYER_RESPONSES = Table("landing", "player_responses", CALL_COLUMNS)
ACHIEVEMENT_RESPONSES = Table("landing", "achievement_responses", CALL_COLUMNS)

# The two endpoints called for every game, mapped to the landing tables for their responses.
RESPONSES_BY_ENDPOINT = {
    "players": PLAYER_RESPONSES,
    "achievements": ACHIEVEMENT_RESPONSES,
}

BRONZE_CATALOG = Table(
    "bronze",
    "catalog",
    "appid bigint, name string, developer string, publisher string, positive bigint, negative bigint, "
    "owners string, playtime bigint, price string, ccu bigint, catalog_page bigint, pulled_at timestamp",
    SEGMENT_PARTITION,
)
BRONZE_PLAYER_COUNTS = Table(
    "bronze",
    "player_counts",
    "appid bigint, name string, player_count bigint, pulled_at timestamp",
    SEGMENT_PARTITION,
)
BRONZE_ACHIEVEMENTS = Table(
    "bronze",
    "achievements",
    f"{ACHIEVEMENT_COLUMNS}, pulled_at timestamp",
    SEGMENT_PARTITION,
)

SILVER_ACHIEVEMENTS = Table("silver", "achievements", ACHIEVEMENT_COLUMNS)

GOLD_SUMMARY = Table(
    "gold",
    "app_achievement_summary",
    "appid bigint, game_name string, total_achievements bigint, avg_completion_percent double, "
    "hardest_achievement_percent double, easiest_achievement_percent double, player_count bigint",
)
GOLD_HARDEST = Table("gold", "hardest_achievements", ACHIEVEMENT_COLUMNS)
GOLD_COMPLETION_FRIENDLY = Table(
    "gold",
    "completion_friendly_games",
    "appid bigint, game_name string, avg_completion_percent double, achievement_count bigint, player_count bigint",
)

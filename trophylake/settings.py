"""Settings that affect pipeline results."""

from dataclasses import dataclass

# API quota per credential in any rolling 24-hour window, shared by both lookup endpoints.
DAILY_CALL_LIMIT = 100_000


@dataclass(frozen=True)
class SilverRule:
    """Thresholds a game must meet to be included in silver.

    A bronze row counts as *played* if its player count exceeds ``min_players``. A game qualifies for
    silver once it has at least ``min_achievements`` played rows.
    """

    min_players: int = 1
    min_achievements: int = 10


DEFAULT_RULE = SilverRule()

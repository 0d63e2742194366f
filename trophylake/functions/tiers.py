"""Bucketing of percentages, player counts and prices for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Exclusive upper bound of each rarity tier, as a percentage; everything else is common.
RARITY_UPPER_BOUNDS = {"ultra_rare": 1, "very_rare": 5, "rare": 20, "uncommon": 50}
RARITIES = (*RARITY_UPPER_BOUNDS, "common")

# Minimum player count of each popularity band.
BAND_LOWER_BOUNDS = (2, 10, 100, 1_000, 10_000)

FULL_PRICE_CENTS = 1_000


def is_percentage(value: Column) -> Column:
    """Check whether the value is between 0 and 100 inclusive. Returns false for NaN."""
    return value.between(0, 100)


def percentage_or_null(value: Column) -> Column:
    """Return the value if it is between 0 and 100, otherwise null so that aggregates skip it."""
    return when(is_percentage(value), value)


def rarity(percentage: Column) -> Column:
    """Return the rarity tier for a percentage."""
    tiers = [
        when(percentage < upper_bound, tier)
        for tier, upper_bound in RARITY_UPPER_BOUNDS.items()
    ]
    return coalesce(*tiers, lit("common"))


def popularity_band(player_count: Column) -> Column:
    """Return the lower bound of the player count's band, or null if it is below the lowest band."""
    return coalesce(
        *[when(player_count >= bound, bound) for bound in reversed(BAND_LOWER_BOUNDS)]
    )


def price_band(price: Column) -> Column:
    """Classify a price string in whole cents as ``free``, ``budget`` or ``full``, or ``unknown`` if invalid."""
    cents = when(price.rlike(r"\A[0-9]{1,9}\z"), price.try_cast("int"))
    return (
        when(cents.isNull(), "unknown")
        .when(cents == 0, "free")
        .when(cents < FULL_PRICE_CENTS, "budget")
        .otherwise("full")
    )

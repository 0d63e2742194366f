"""Column expressions: JSON payloads, UTC calendar, rarity tiers and text."""

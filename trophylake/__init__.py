"""Game achievement analytics on Spark: from raw API responses to bronze, silver and gold tables."""

from trophylake.settings import SilverRule
from trophylake.sources.warehouse import Warehouse

__all__ = ["SilverRule", "Warehouse"]

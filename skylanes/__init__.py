"""Weekly origin-destination travel flows on Spark.

The package turns airport-to-airport itinerary extracts into weekly edge lists
between countries or finer administrative areas, dates each week from the
data provider's own calendar, reports airports that cannot be placed, and
publishes or incrementally merges the results. Every transform takes and
returns Spark DataFrames; I/O lives in ``sources`` and ``sinks``.
"""

from skylanes.schemas import LEVELS, parse_level

__all__ = ["LEVELS", "parse_level"]

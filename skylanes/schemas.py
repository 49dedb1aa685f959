"""Declared schemas and the aggregation levels."""

from __future__ import annotations

from pyspark.sql import types as T

# Aggregation levels: admin0 is the country, admin1 ... admin5 are ever finer
# administrative areas taken from the airport lookup's id_1 ... id_5 columns.
LEVELS = ("admin0", "admin1", "admin2", "admin3", "admin4", "admin5")

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()


def _place(prefix: str) -> list[tuple[str, T.DataType]]:
    return [
        (f"{prefix}_airport", _S),
        (f"{prefix}_city", _S),
        (f"{prefix}_country", _S),
        (f"{prefix}_continent", _S),
        (f"{prefix}_iata_region", _S),
        (f"{prefix}_unwto_region", _I),
    ]


def _via(n: int) -> list[tuple[str, T.DataType]]:
    return [
        (f"via_airport_{n}", _S),
        (f"via_city_{n}", _S),
        (f"via_country_{n}", _S),
        (f"via_continent_{n}", _S),
        (f"via_iata_region_{n}", _S),
        (f"via_unwto_region_{n}", _I),
    ]


# The 35 columns of a weekly traffic extract, in the provider's file order.
TRAFFIC_FIELDS: list[tuple[str, T.DataType]] = (
    _place("origin")
    + _place("destination")
    + _via(1)
    + _via(2)
    + [
        ("traffic_estimation", _L),
        ("traffic_estimation_first", _L),
        ("traffic_estimation_business", _L),
        ("traffic_estimation_economy", _L),
        ("route", _S),
        ("operating_carrier_1", _S),
        ("operating_carrier_2", _S),
        ("operating_carrier_3", _S),
        ("day_pattern", _S),
        ("year", _I),
        ("week", _I),
    ]
)
TRAFFIC_COLUMNS = [name for name, _ in TRAFFIC_FIELDS]
TRAFFIC_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRAFFIC_FIELDS])

ADMIN_COLUMNS = ["iata_code", "id_0", "id_1", "id_2", "id_3", "id_4", "id_5"]
ADMIN_SCHEMA = T.StructType([T.StructField(n, _S, True) for n in ADMIN_COLUMNS])

# Stored aggregate part files: year, week, count, origin, destination, then for
# levels 1-5 one sample airport pair.
FLOW_PART_TYPES: dict[str, T.DataType] = {
    "year": _I,
    "week": _I,
    "count": _L,
    "cnt": _L,
    "origin": _S,
    "destination": _S,
    "orig": _S,
    "dest": _S,
    "origin_airport": _S,
    "destination_airport": _S,
}
DEFAULT_PART_FIELDS = ("year", "week", "count", "origin", "destination")

# Published weekly edge list: one folder per week, columns orig, dest, cnt.
EDGE_SCHEMA = T.StructType(
    [T.StructField("orig", _S, True), T.StructField("dest", _S, True), T.StructField("cnt", _L, True)]
)


def parse_level(level: str) -> int:
    """Return the depth (0-5) of an aggregation level such as ``"admin3"``.

    Matching is exact and case-sensitive; anything else raises ``ValueError``
    so that a bad level fails before any data is read.
    """
    if not isinstance(level, str) or level not in LEVELS:
        raise ValueError(f"invalid aggregation level {level!r}; expected one of {', '.join(LEVELS)}")
    return LEVELS.index(level)

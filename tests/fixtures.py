"""Small hand-built tables: a nine-row weekly extract, its airport lookup and the
expected results at admin0, admin1 and admin3 (all week 1 of 2015, anchor 2015-01-05).

The rows and totals are recorded sample values of the provider's format.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from skylanes.schemas import ADMIN_SCHEMA, TRAFFIC_COLUMNS, TRAFFIC_SCHEMA
from pyspark.sql import types as T

# (origin_airport, origin_country, destination_airport, destination_country, traffic_estimation)
SAMPLE_TRIPS = [
    ("MAM", "MX", "PMI", "ES", 0),
    ("ACV", "US", "KBP", "UA", 0),
    ("BGW", "IQ", "GZP", "TR", 2),
    ("THD", "VN", "TBB", "VN", 16),
    ("VVI", "BO", "CPH", "DK", 0),
    ("JMS", "US", "ASE", "US", 0),
    ("MLX", "TR", "OZH", "UA", 2),
    ("ORH", "US", "BQN", "PR", 0),
    ("ORH", "US", "BQN", "PR", 1),
]

# iata_code -> (id_1, id_3)
SAMPLE_LOOKUP = {
    "MAM": ("mex_145_28_gadm2-8", None),
    "PMI": ("esp_215_13_gadm2-8", "esp_215_13_44_328_gadm2-8"),
    "ACV": ("usa_244_5_gadm2-8", None),
    "KBP": ("ukr_240_12_gadm2-8", None),
    "BGW": ("irq_108_10_gadm2-8", None),
    "GZP": ("tur_235_11_gadm2-8", None),
    "THD": ("vnm_250_57_gadm2-8", "vnm_250_57_622_9818_gadm2-8"),
    "TBB": ("vnm_250_45_gadm2-8", "vnm_250_45_482_7403_gadm2-8"),
    "VVI": ("bol_28_8_gadm2-8", "bol_28_8_84_291_gadm2-8"),
    "CPH": ("dnk_64_1_gadm2-8", None),
    "JMS": ("usa_244_35_gadm2-8", None),
    "ASE": ("usa_244_6_gadm2-8", None),
    "MLX": ("tur_235_55_gadm2-8", None),
    "OZH": ("ukr_240_26_gadm2-8", None),
    "ORH": ("usa_244_22_gadm2-8", None),
    "BQN": ("pri_183_4_gadm2-8", None),
}

EXPECTED_ADMIN0 = [
    ("IQ", "TR", 2), ("US", "US", 0), ("BO", "DK", 0), ("VN", "VN", 16),
    ("US", "UA", 0), ("US", "PR", 1), ("MX", "ES", 0), ("TR", "UA", 2),
]
EXPECTED_ADMIN1 = [
    ("mex_145_28_gadm2-8", "esp_215_13_gadm2-8", 0),
    ("usa_244_5_gadm2-8", "ukr_240_12_gadm2-8", 0),
    ("tur_235_55_gadm2-8", "ukr_240_26_gadm2-8", 2),
    ("usa_244_22_gadm2-8", "pri_183_4_gadm2-8", 1),
    ("irq_108_10_gadm2-8", "tur_235_11_gadm2-8", 2),
    ("vnm_250_57_gadm2-8", "vnm_250_45_gadm2-8", 16),
    ("bol_28_8_gadm2-8", "dnk_64_1_gadm2-8", 0),
    ("usa_244_35_gadm2-8", "usa_244_6_gadm2-8", 0),
]
EXPECTED_ADMIN3 = [
    (None, "esp_215_13_44_328_gadm2-8", 0),
    ("bol_28_8_84_291_gadm2-8", None, 0),
    ("vnm_250_57_622_9818_gadm2-8", "vnm_250_45_482_7403_gadm2-8", 16),
    (None, None, 5),
]
ANCHOR_2015 = dt.date(2015, 1, 5)


def traffic_rows(trips, year=2015, week=1, source_file="t_W_2015_01.csv.gz", **extra):
    """Full 35-column traffic rows (plus source_file) from short trip tuples."""
    rows = []
    for trip in trips:
        o_air, o_cty, d_air, d_cty, est = trip[:5]
        values = dict.fromkeys(TRAFFIC_COLUMNS)
        values.update(
            origin_airport=o_air, origin_country=o_cty, destination_airport=d_air,
            destination_country=d_cty, traffic_estimation=est, year=year, week=week,
        )
        values.update(extra)
        if len(trip) > 5:
            values.update(trip[5])
        rows.append(tuple(values[c] for c in TRAFFIC_COLUMNS) + (values.get("source_file", source_file),))
    return rows


TRAFFIC_TABLE_SCHEMA = T.StructType(TRAFFIC_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])


def sample_traffic(spark, trips=SAMPLE_TRIPS, **kw):
    return spark.createDataFrame(traffic_rows(trips, **kw), TRAFFIC_TABLE_SCHEMA)


def sample_lookup(spark, lookup=SAMPLE_LOOKUP):
    rows = [Row(iata_code=k, id_0=None, id_1=v[0], id_2=None, id_3=v[1], id_4=None, id_5=None) for k, v in lookup.items()]
    return spark.createDataFrame(rows, ADMIN_SCHEMA)


def sample_calendar(spark, rows=None):
    rows = rows or [(1, 2015, 1, ANCHOR_2015, ANCHOR_2015 + dt.timedelta(days=6))]
    return spark.createDataFrame(rows, "line_no bigint, nYear int, nWeek int, datStart date, datEnd date")

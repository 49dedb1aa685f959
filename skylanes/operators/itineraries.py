"""Operators on whole itineraries: their legs, their stopovers and the airports they pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylanes.operators.flows import MEASURE
from skylanes.operators.joins import SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.session import work_dir
from skylanes.sinks.layout import stage

STOPS = ("via_airport_1", "via_airport_2")


def stations() -> Column:
    """The airports of an itinerary in order, without the NULLs."""
    return F.filter(F.array("origin_airport", *STOPS, "destination_airport"), lambda x: x.isNotNull())


def flight_leg_flows(traffic: DataFrame) -> DataFrame:
    """Weekly travellers on each flown leg, and those of them whose itinerary has a stopover.

    A station and the next one form a leg unless they are equal. A leg that
    one itinerary flies twice counts twice.
    """
    rows = traffic.where(F.col("year").isNotNull() & F.col("week").isNotNull() & F.col(MEASURE).isNotNull())
    at = stations()
    starts, ends = F.slice(at, F.lit(1), F.greatest(F.size(at) - 1, F.lit(0))), F.slice(at, 2, 3)
    legs = F.filter(
        F.arrays_zip(starts.alias("from_airport"), ends.alias("to_airport")), lambda x: x["from_airport"] != x["to_airport"]
    )
    connecting = F.when(F.coalesce(*STOPS).isNotNull(), F.col(MEASURE)).otherwise(0)
    return (
        rows.select("year", "week", MEASURE, connecting.alias("connecting"), F.inline(legs))
        .groupBy("year", "week", "from_airport", "to_airport")
        .agg(F.sum(MEASURE).alias("travellers"), F.sum("connecting").cast("long").alias("connecting"))
    )


def route_stopover_share(traffic: DataFrame) -> DataFrame:
    """Per week and country pair, the shares of travellers with one and with two stopovers.

    The shares are NULL where nobody travels; what they leave of 1 is the nonstop share.
    """
    stops = sum((F.col(c).isNotNull().cast("int") for c in STOPS), F.lit(0))

    def travellers(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(MEASURE))), F.lit(0))

    totals = traffic.groupBy(
        "year", "week", F.col("origin_country").alias("orig"), F.col("destination_country").alias("dest")
    ).agg(travellers(F.lit(True)).alias("travellers"), travellers(stops == 1).alias("_one"), travellers(stops == 2).alias("_two"))
    some = F.nullif("travellers", F.lit(0))
    return totals.select(
        "year", "week", "orig", "dest", "travellers", (F.col("_one") / some).alias("one_stop_share"), (F.col("_two") / some).alias("two_stop_share")
    )


def screening_airports(traffic: DataFrame, airports: int = 20) -> DataFrame:
    """Airports where screening meets most travellers of a year, each trip counted once.

    Airports are chosen one after another: next is the one with the most
    travellers on itineraries that pass no chosen airport yet, ties to the
    smallest code. The traffic is first summed by the set of airports passed.
    Each choice is one aggregation over those sums; only the choices, one
    airport per year, reach the Spark driver.
    """
    spark = traffic.sparkSession
    rows = traffic.where(F.col("year").isNotNull() & (F.col(MEASURE) > 0))
    trips = rows.groupBy("year", F.array_sort(F.array_distinct(stations())).alias("passed")).agg(F.sum(MEASURE).alias("w"))
    trips = stage(trips.where(F.size("passed") > 0), work_dir(spark, "passed_airports"))
    chosen: dict[int, list[str]] = {}
    found = []
    for position in range(1, airports + 1):
        left = trips
        if chosen:
            so_far = spark.createDataFrame(list(chosen.items()), "year int, chosen array<string>")
            left = trips.join(F.broadcast(so_far), "year").where(~F.arrays_overlap("passed", "chosen"))
        met = left.select("year", "w", F.explode("passed").alias("airport")).groupBy("year", "airport").agg(F.sum("w").alias("added"))
        best = met.groupBy("year").agg(F.min(F.struct((-F.col("added")).alias("less"), "airport")).alias("best")).collect()
        if not best:
            break
        # A year without travellers left has no choice any more, so its rows need not be looked at again.
        chosen = {r.year: [*chosen.get(r.year, []), r.best.airport] for r in best}
        found += [(r.year, position, r.best.airport, -r.best.less) for r in best]
    if not found:
        return spark.createDataFrame([], "year int, position int, airport string, added bigint, met double")
    # The share is of all travellers, those who pass no known airport included.
    totals = bounded_broadcast(rows.groupBy("year").agg(F.sum(MEASURE).alias("all")), SMALL_BROADCAST_ROWS)
    so_far = F.sum("added").over(Window.partitionBy("year").orderBy("position"))
    picks = spark.createDataFrame(found, "year int, position int, airport string, added bigint")
    return picks.join(totals, "year").select("year", "position", "airport", "added", (so_far / F.col("all")).alias("met"))

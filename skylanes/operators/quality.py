"""Data-quality checks on the extract, the airport lookup and the calendar.

Each check reduces the big traffic table with a map-side-combined aggregation
first (by airport pair, file or week), and only then joins the small lookup
or calendar, so the wide rows are never shuffled to satisfy a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylanes.functions.columns import month_token
from skylanes.operators.flows import MEASURE
from skylanes.operators.joins import LOOKUP_BROADCAST_ROWS, SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.operators.weeks import with_week_start, year_anchors
from skylanes.schemas import TRAFFIC_COLUMNS, parse_level


def _codes(admins: DataFrame) -> DataFrame:
    return bounded_broadcast(admins.select("iata_code").distinct(), LOOKUP_BROADCAST_ROWS)


def _airports(df: DataFrame) -> DataFrame:
    """Distinct non-NULL airport values used at either end."""
    return (
        df.select(F.explode(F.array("origin_airport", "destination_airport")).alias("airport"))
        .where(F.col("airport").isNotNull())
        .distinct()
    )


def airports_without_admin(traffic: DataFrame, admins: DataFrame, level: str) -> DataFrame:
    """Airports that cannot be placed in an area at ``level`` (admin1 ... admin5).

    ``not_in_lookup``: the code equals no lookup code exactly (case and spaces
    count). ``null_admin``: the airport is on a row whose two ends both match,
    and one of its lookup rows has no id at this level. The two reasons never
    meet on one airport, because the second needs a lookup match.
    """
    depth = parse_level(level)
    if depth == 0:
        raise ValueError("admin0 uses the extract's country columns; no airport can be unplaced")
    codes = _codes(admins)
    pairs = traffic.select("origin_airport", "destination_airport").distinct()
    missing = (
        _airports(pairs)
        .join(codes, F.col("airport") == F.col("iata_code"), "left_anti")
        .withColumn("reason", F.lit("not_in_lookup"))
    )
    matched = pairs.join(codes, F.col("origin_airport") == F.col("iata_code"), "left_semi").join(
        codes, F.col("destination_airport") == F.col("iata_code"), "left_semi"
    )
    null_codes = bounded_broadcast(
        admins.where(F.col(f"id_{depth}").isNull()).select("iata_code").distinct(), LOOKUP_BROADCAST_ROWS
    )
    unplaced = (
        _airports(matched)
        .join(null_codes, F.col("airport") == F.col("iata_code"), "left_semi")
        .withColumn("reason", F.lit("null_admin"))
    )
    return missing.unionByName(unplaced)


QUARANTINE_REASONS = ("no_year", "no_week", "no_anchor", "no_measure")


def classify_rows(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a row fails, or NULL for a valid row.

    In order: ``no_year``, ``no_week``, ``no_anchor`` (the calendar has no line
    for the year) and ``no_measure``. Week numbers are not range-checked.
    """
    years = bounded_broadcast(
        calendar.where(F.col("nYear").isNotNull()).select(F.col("nYear").alias("_cal_year")).distinct(),
        SMALL_BROADCAST_ROWS,
    )
    flagged = traffic.join(years, F.col("year") == F.col("_cal_year"), "left")
    reason = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("week").isNull(), "no_week")
        .when(F.col("_cal_year").isNull(), "no_anchor")
        .when(F.col(MEASURE).isNull(), "no_measure")
    )
    return flagged.withColumn("reason", reason).drop("_cal_year")


QUARANTINE_COLUMNS = ("source_file", "origin_airport", "destination_airport", "year", "week", MEASURE, "reason")


def quarantined_rows(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows that cannot be dated or counted, each with its reason."""
    return classify_rows(traffic, calendar).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def line_digest() -> Column:
    """A 256-bit digest of all provider columns of an extract line, in which NULL and empty text differ."""
    line = F.to_json(F.struct(*TRAFFIC_COLUMNS), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(line.cast("binary"), 256))


def duplicate_extract_rows(traffic: DataFrame) -> DataFrame:
    """Groups of identical extract lines (all 35 provider columns) with more than one member.

    Lines are grouped by their digest; besides it only the reported columns
    are shuffled.
    """
    shown = ["origin_airport", "destination_airport", "year", "week", "route", MEASURE]
    groups = (
        traffic.select(line_digest().alias("_line"), *shown, "source_file")
        .groupBy("_line", *shown)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
    )
    return groups.where(F.col("copies") > 1).select(
        "origin_airport",
        "destination_airport",
        "year",
        "week",
        "route",
        MEASURE,
        "copies",
        "files",
        (F.col(MEASURE) * (F.col("copies") - 1)).alias("extra_travellers"),
    )


def late_rows_report(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows delivered in a file of a later month than their travel week.

    The travel month is that of ``week_start + 3`` days (the week's middle);
    the file month is the first ``YYYY_MM`` in the file name.
    """
    per_week = traffic.groupBy("source_file", "year", "week").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(MEASURE).alias("travellers")
    )
    dated = with_week_start(per_week, year_anchors(calendar))
    travel = F.date_add("week_start", 3)
    file_month = month_token("source_file")
    fy = F.substring(file_month, 1, 4).cast("int")
    fm = F.substring(file_month, 6, 2).cast("int")
    late = dated.where(
        F.col("week_start").isNotNull()
        & file_month.isNotNull()
        & (F.date_format(travel, "yyyy-MM") < file_month)
    )
    return (
        late.withColumn("months_late", (fy * 12 + fm - (F.year(travel) * 12 + F.month(travel))).cast("int"))
        .groupBy("source_file", "week_start")
        .agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum("travellers"), F.lit(0)).alias("travellers"),
            F.max("months_late").alias("months_late"),
        )
    )


def lookup_duplicate_codes(admins: DataFrame) -> DataFrame:
    """Codes listed more than once; ``conflicting`` when their area tuples differ."""
    ids = F.struct(*[f"id_{i}" for i in range(6)])
    return (
        admins.groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct(ids).alias("variants"))
        .where(F.col("listings") > 1)
        .withColumn("conflicting", F.col("variants") > 1)
    )


def _pair_totals(traffic: DataFrame, keys=()) -> DataFrame:
    return (
        traffic.where(F.col(MEASURE).isNotNull())
        .groupBy(*keys, "origin_airport", "destination_airport")
        .agg(F.sum(MEASURE).alias("m"))
    )


def lookup_coverage_by_level(traffic: DataFrame, admins: DataFrame) -> DataFrame:
    """Per level 1-5: traffic placed in named areas at both ends, lost, or unknown.

    ``lost`` counts rows with an end missing from the lookup once; matched rows
    pair with every lookup row of their codes, as the level flows do. Traffic
    is first summed per airport pair, so the joins touch one row per route.
    """
    pairs = _pair_totals(traffic)
    codes = _codes(admins)
    flagged = pairs.join(
        codes.select(F.col("iata_code").alias("origin_airport"), F.lit(True).alias("_o")), "origin_airport", "left"
    ).join(codes.select(F.col("iata_code").alias("destination_airport"), F.lit(True).alias("_d")), "destination_airport", "left")
    both = F.col("_o").isNotNull() & F.col("_d").isNotNull()
    names = F.array(*[F.lit(f"admin{n}") for n in range(1, 6)])
    totals = flagged.select(
        F.explode(names).alias("level"),
        F.col("m").alias("total"),
        F.when(~both, F.col("m")).alias("lost"),
        F.lit(None).cast("bigint").alias("mapped"),
        F.lit(None).cast("bigint").alias("unknown"),
    )
    ids = [f"id_{i}" for i in range(1, 6)]
    o = bounded_broadcast(
        admins.select(F.col("iata_code").alias("origin_airport"), *[F.col(i).alias("o_" + i) for i in ids]),
        LOOKUP_BROADCAST_ROWS,
    )
    d = bounded_broadcast(
        admins.select(F.col("iata_code").alias("destination_airport"), *[F.col(i).alias("d_" + i) for i in ids]),
        LOOKUP_BROADCAST_ROWS,
    )
    joined = pairs.join(o, "origin_airport").join(d, "destination_airport")
    per_level = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f"admin{n}").alias("level"),
                    F.when(F.col(f"o_id_{n}").isNotNull() & F.col(f"d_id_{n}").isNotNull(), F.col("m")).alias("mapped"),
                    F.when(F.col(f"o_id_{n}").isNull() | F.col(f"d_id_{n}").isNull(), F.col("m")).alias("unknown"),
                )
                for n in range(1, 6)
            ]
        )
    )
    placed = joined.select(per_level.alias("s")).select(
        "s.level",
        F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("lost"),
        "s.mapped",
        "s.unknown",
    )
    zero = F.lit(0)
    return (
        totals.unionByName(placed)
        .groupBy("level")
        .agg(
            F.coalesce(F.sum("total"), zero).alias("total"),
            F.coalesce(F.sum("lost"), zero).alias("lost"),
            F.coalesce(F.sum("mapped"), zero).alias("mapped"),
            F.coalesce(F.sum("unknown"), zero).alias("unknown"),
        )
    )


def calendar_check(calendar: DataFrame) -> DataFrame:
    """Per calendar year: anchor, earliest start, line and week counts and irregular gaps.

    ``irregular_gaps`` counts consecutive distinct start dates (in date order)
    that are not exactly seven days apart.
    """
    summary = calendar.groupBy("nYear").agg(
        F.min_by("datStart", "line_no").alias("anchor"),
        F.min("datStart").alias("earliest"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("datStart").alias("weeks"),
    )
    starts = calendar.where(F.col("datStart").isNotNull()).select("nYear", "datStart").distinct()
    prev = F.lag("datStart").over(Window.partitionBy("nYear").orderBy("datStart"))
    gaps = (
        starts.withColumn("_gap", F.datediff("datStart", prev))
        .groupBy("nYear")
        .agg(F.count(F.when(F.col("_gap") != 7, True)).alias("irregular_gaps"))
    )
    return (
        summary.join(gaps, summary["nYear"].eqNullSafe(gaps["nYear"]), "left")
        .select(
            summary["nYear"],
            "anchor",
            "earliest",
            "lines",
            "weeks",
            (F.col("lines") - F.col("weeks")).alias("repeated_lines"),
            (~F.col("anchor").eqNullSafe(F.col("earliest"))).alias("first_not_earliest"),
            F.coalesce("irregular_gaps", F.lit(0)).alias("irregular_gaps"),
        )
    )


def level_reconciliation(traffic: DataFrame, admins: DataFrame) -> DataFrame:
    """Per (year, week): country-level total, lookup-level total and the difference.

    Every level 1-5 keeps the same rows (both codes must match), so one
    ``level_total`` serves them all. Repeated lookup codes multiply a row, so
    the lookup is reduced to a listing count per code.
    """
    pairs = traffic.groupBy("year", "week", "origin_airport", "destination_airport").agg(F.sum(MEASURE).alias("m"))
    listings = admins.groupBy("iata_code").agg(F.count(F.lit(1)).alias("k"))
    listings = bounded_broadcast(listings, LOOKUP_BROADCAST_ROWS)
    o = listings.select(F.col("iata_code").alias("origin_airport"), F.col("k").alias("ko"))
    d = listings.select(F.col("iata_code").alias("destination_airport"), F.col("k").alias("kd"))
    joined = pairs.join(o, "origin_airport", "left").join(d, "destination_airport", "left")
    return (
        joined.groupBy("year", "week")
        .agg(
            F.coalesce(F.sum("m"), F.lit(0)).alias("admin0_total"),
            F.coalesce(F.sum(F.col("m") * F.col("ko") * F.col("kd")), F.lit(0)).alias("level_total"),
        )
        .withColumn("lost", F.col("admin0_total") - F.col("level_total"))
    )


def cabin_split_mismatch(traffic: DataFrame) -> DataFrame:
    """Per (file, year, week): rows whose cabin counts do not add up to the total."""
    parts = F.col("traffic_estimation_first") + F.col("traffic_estimation_business") + F.col("traffic_estimation_economy")
    gap = parts - F.col(MEASURE)
    return (
        traffic.where(gap.isNotNull() & (gap != 0))
        .groupBy("source_file", "year", "week")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(gap).alias("gap"))
    )


def airport_code_variants(traffic: DataFrame, admins: DataFrame) -> DataFrame:
    """Codes that miss the lookup only through case or surrounding spaces."""
    per_value = (
        traffic.select(F.explode(F.array_distinct(F.array("origin_airport", "destination_airport"))).alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    canon = bounded_broadcast(
        admins.select(F.upper(F.trim("iata_code")).alias("canonical")).distinct(), LOOKUP_BROADCAST_ROWS
    )
    return (
        per_value.join(_codes(admins), F.col("code") == F.col("iata_code"), "left_anti")
        .withColumn("canonical", F.upper(F.trim("code")))
        .join(canon, "canonical", "left_semi")
        .select("code", "canonical", "rows")
    )


__all__ = [
    "airport_code_variants",
    "airports_without_admin",
    "cabin_split_mismatch",
    "calendar_check",
    "classify_rows",
    "duplicate_extract_rows",
    "late_rows_report",
    "level_reconciliation",
    "lookup_coverage_by_level",
    "lookup_duplicate_codes",
    "quarantined_rows",
]

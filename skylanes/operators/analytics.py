"""Weekly travel analytics on country flows.

Each starts from a map-side-combined aggregation of the extract to country
pairs per week (or year), which bounds everything downstream by the number of
country pairs and weeks. Windows partition by a country pair or an origin
country, so one partition holds at most a few hundred weekly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylanes.operators.flows import MEASURE, airport_pair_sums, level_ends, lookup_level_ends
from skylanes.operators.weeks import dated_flows, with_week_start, year_anchors

def _zero():
    return F.lit(0).cast("bigint")


def _nonnull(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def node_strength_weekly(traffic: DataFrame) -> DataFrame:
    """Travellers leaving, arriving and staying inside each country per week."""
    pairs = (
        traffic.where(_nonnull("year", "week", MEASURE))
        .groupBy("year", "week", "origin_country", "destination_country")
        .agg(F.sum(MEASURE).alias("m"))
    )
    o, d, m = F.col("origin_country"), F.col("destination_country"), F.col("m")
    same = o.eqNullSafe(d)
    entries = F.array(
        F.when(o.isNotNull(), F.struct(o.alias("country"), F.when(~same, m).otherwise(_zero()).alias("outbound"), _zero().alias("inbound"), F.when(same, m).otherwise(_zero()).alias("internal"))),
        F.when(d.isNotNull() & ~same, F.struct(d.alias("country"), _zero().alias("outbound"), m.alias("inbound"), _zero().alias("internal"))),
    )
    exploded = pairs.select("year", "week", F.explode(entries).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy("year", "week", F.col("e.country").alias("country")).agg(
        F.sum("e.outbound").alias("outbound"), F.sum("e.inbound").alias("inbound"), F.sum("e.internal").alias("internal")
    )


def net_flow_pairs(traffic: DataFrame) -> DataFrame:
    """Per week and unordered country pair (a < b): travellers each way and the net flow."""
    o, d = F.col("origin_country"), F.col("destination_country")
    rows = traffic.where(_nonnull("year", "week", "origin_country", "destination_country") & (o != d))
    a, b = F.least(o, d), F.greatest(o, d)
    return (
        rows.groupBy("year", "week", a.alias("a"), b.alias("b"))
        .agg(
            F.coalesce(F.sum(F.when(o < d, F.col(MEASURE))), _zero()).alias("a_to_b"),
            F.coalesce(F.sum(F.when(o > d, F.col(MEASURE))), _zero()).alias("b_to_a"),
        )
        .withColumn("net", F.col("a_to_b") - F.col("b_to_a"))
    )


def domestic_share_weekly(traffic: DataFrame) -> DataFrame:
    """Share of each country's departing travellers whose trip ends in the same country."""
    o, d = F.col("origin_country"), F.col("destination_country")
    return (
        traffic.where(_nonnull("origin_country", "year", "week", MEASURE))
        .groupBy("year", "week", "origin_country")
        .agg(
            F.sum(MEASURE).alias("departing"),
            F.coalesce(F.sum(F.when(o == d, F.col(MEASURE))), _zero()).alias("domestic"),
        )
        .withColumn(
            "share",
            F.when(F.col("departing") != 0, F.col("domestic").cast("double") / F.col("departing").cast("double")),
        )
    )


def _dated_country_edges(traffic: DataFrame, calendar: DataFrame, drop_null_countries: bool = False) -> DataFrame:
    rows = traffic.where(F.col(MEASURE).isNotNull())
    if drop_null_countries:
        rows = rows.where(_nonnull("origin_country", "destination_country"))
    return dated_flows(rows, year_anchors(calendar), "admin0")


def week_over_week_change(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each dated country edge with the same pair's count one calendar week earlier."""
    edges = _dated_country_edges(traffic, calendar)
    w = Window.partitionBy("orig", "dest").orderBy("week_start")
    prev_week, prev_cnt = F.lag("week_start").over(w), F.lag("cnt").over(w)
    return edges.select(
        "week_start",
        "orig",
        "dest",
        "cnt",
        F.when(prev_week == F.date_sub("week_start", 7), prev_cnt).otherwise(_zero()).alias("prev_cnt"),
    ).withColumn("change", F.col("cnt") - F.col("prev_cnt"))


def monthly_od_rollup(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    """Dated weekly country flows rolled up to the month of each week's start."""
    weekly = dated_flows(traffic, year_anchors(calendar), "admin0")
    return weekly.groupBy(F.date_format("week_start", "yyyy-MM").alias("month"), "orig", "dest").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("weeks")
    )


def top_destinations_per_origin(traffic: DataFrame, k: int = 10) -> DataFrame:
    """For each origin country and year, the ``k`` destination countries with most travellers.

    A top-k report: ties break on the destination code.
    """
    totals = (
        traffic.where(_nonnull("year", "origin_country", "destination_country", MEASURE))
        .groupBy("year", "origin_country", "destination_country")
        .agg(F.sum(MEASURE).alias("travellers"))
    )
    w = Window.partitionBy("year", "origin_country").orderBy(F.desc("travellers"), F.asc("destination_country"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "origin_country", "rank", "destination_country", "travellers")
    )


def transit_hub_volume(traffic: DataFrame) -> DataFrame:
    """Weekly travellers and itineraries through each stopover airport."""
    hubs = F.array_distinct(F.filter(F.array("via_airport_1", "via_airport_2"), lambda x: x.isNotNull()))
    return (
        traffic.where(_nonnull("year", "week", MEASURE))
        .select("year", "week", MEASURE, F.explode(hubs).alias("airport"))
        .groupBy("year", "week", "airport")
        .agg(F.sum(MEASURE).alias("travellers"), F.count(F.lit(1)).alias("itineraries"))
    )


def new_routes_report(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    """Airport pairs with their first dated week carrying travellers, and how many weeks follow."""
    rows = traffic.where(_nonnull("origin_airport", "destination_airport", "week") & (F.col(MEASURE) > 0)).select(
        "origin_airport", "destination_airport", "year", "week", MEASURE
    )
    dated = with_week_start(rows, year_anchors(calendar)).where(F.col("week_start").isNotNull())
    weekly = dated.groupBy("origin_airport", "destination_airport", "week_start").agg(F.sum(MEASURE).alias("cnt"))
    return weekly.groupBy("origin_airport", "destination_airport").agg(
        F.min("week_start").alias("first_week"),
        F.min_by("cnt", "week_start").alias("travellers"),
        (F.count(F.lit(1)) - 1).alias("later_weeks"),
    )


def flow_anomalies(traffic: DataFrame, calendar: DataFrame, weeks: int = 8, sigmas: int = 3, floor: int = 10) -> DataFrame:
    """Country-pair weeks far above the pair's previous ``weeks`` weeks.

    The history is the pair's count at each of the ``weeks`` earlier week
    starts, 0 where absent; an edge is flagged when ``cnt > mean + sigmas*sd``
    (population sd) and ``cnt >= floor``. The test is done in exact decimal
    arithmetic; mean, sd and z are reported as doubles.
    """
    edges = _dated_country_edges(traffic, calendar, drop_null_countries=True)
    day = F.datediff("week_start", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("orig", "dest").orderBy(day).rangeBetween(-7 * weeks, -7)
    c = F.col("cnt").cast("decimal(38,0)")
    hist = edges.select(
        "week_start",
        "orig",
        "dest",
        "cnt",
        F.coalesce(F.sum(c).over(w), F.lit(0).cast("decimal(38,0)")).alias("s1"),
        F.coalesce(F.sum(c * c).over(w), F.lit(0).cast("decimal(38,0)")).alias("s2"),
    )
    n = F.lit(weeks).cast("decimal(38,0)")
    spread = n * F.col("s2") - F.col("s1") * F.col("s1")  # n^2 * variance, exact
    lead = n * c - F.col("s1")  # n * (cnt - mean), exact
    flagged = hist.where(
        (F.col("cnt") >= floor) & (lead > 0) & (lead * lead > F.lit(sigmas * sigmas) * spread)
    )
    mean = F.col("s1").cast("double") / weeks
    sd = F.sqrt(F.greatest(spread.cast("double"), F.lit(0.0))) / weeks
    return flagged.select(
        "week_start",
        "orig",
        "dest",
        "cnt",
        mean.alias("mean"),
        sd.alias("sd"),
        F.when(spread != 0, (F.col("cnt") - mean) / sd).alias("z"),
    )


def yearly_country_totals(traffic: DataFrame) -> DataFrame:
    """Travellers leaving and arriving per country and year, and its distinct destinations."""
    pairs = (
        traffic.where(F.col("year").isNotNull())
        .groupBy("year", "origin_country", "destination_country")
        .agg(F.sum(MEASURE).alias("m"))
    )
    o, d, m = F.col("origin_country"), F.col("destination_country"), F.col("m")
    entries = F.array(
        F.when(o.isNotNull(), F.struct(o.alias("country"), m.alias("outbound"), F.lit(None).cast("bigint").alias("inbound"), d.alias("partner"))),
        F.when(d.isNotNull(), F.struct(d.alias("country"), F.lit(None).cast("bigint").alias("outbound"), m.alias("inbound"), F.lit(None).cast("string").alias("partner"))),
    )
    exploded = pairs.select("year", F.explode(entries).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy("year", F.col("e.country").alias("country")).agg(
        F.coalesce(F.sum("e.outbound"), _zero()).alias("outbound"),
        F.coalesce(F.sum("e.inbound"), _zero()).alias("inbound"),
        F.count("e.partner").alias("destinations"),
    )


def cabin_class_flows(traffic: DataFrame) -> DataFrame:
    """Weekly country-to-country travellers per cabin class, summed as delivered."""
    return traffic.groupBy(
        "year", "week", F.col("origin_country").alias("orig"), F.col("destination_country").alias("dest")
    ).agg(
        F.sum("traffic_estimation_first").alias("first"),
        F.sum("traffic_estimation_business").alias("business"),
        F.sum("traffic_estimation_economy").alias("economy"),
        F.sum(MEASURE).alias("total"),
    )


def week_completeness(traffic: DataFrame, extract_files: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each dated week's travellers as known after every delivery that added rows to it.

    ``complete`` is the share of all that has arrived for the week to date; it
    is NULL for a week without travellers. Rows of files that are not listed
    and undated rows are left out.
    """
    per_file = traffic.groupBy("source_file", "year", "week").agg(F.coalesce(F.sum(MEASURE), _zero()).alias("added"))
    files = extract_files.select(F.col("file_name").alias("source_file"), "delivered_at")
    arrived = with_week_start(per_file, year_anchors(calendar)).where(F.col("week_start").isNotNull()).join(files, "source_file")
    steps = arrived.groupBy("week_start", "delivered_at").agg(F.sum("added").alias("added"))
    week = Window.partitionBy("week_start")
    so_far = F.sum("added").over(week.orderBy("delivered_at"))
    total = F.sum("added").over(week)
    return steps.select("week_start", "delivered_at", "added", so_far.alias("so_far"), (so_far / F.nullif(total, _zero())).alias("complete"))


def od_admin_levels_summary(traffic: DataFrame, admins: DataFrame) -> DataFrame:
    """Pairs, travellers and the share of travellers in unknown areas, per level and week.

    All levels come from one sum per airport pair.
    """
    pairs = airport_pair_sums(traffic)
    country = level_ends(pairs, "admin0").withColumn("level", F.lit("admin0"))
    ends = country.unionByName(lookup_level_ends(pairs, admins))
    flows = ends.groupBy("level", "year", "week", "orig", "dest").agg(F.coalesce(F.sum(MEASURE), _zero()).alias("m"))
    unknown = F.coalesce(F.sum(F.when(F.col("orig").isNull() | F.col("dest").isNull(), F.col("m"))), _zero())
    weeks = flows.groupBy("level", "year", "week").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("m").alias("travellers"), unknown.alias("_unknown")
    )
    share = F.col("_unknown") / F.nullif("travellers", _zero())
    return weeks.select("level", "year", "week", "pairs", "travellers", share.alias("unknown_share"))

"""Statistical models of travel flows, fitted with DataFrame aggregations.

The gravity model is ordinary least squares solved from per-year sufficient
statistics (sums of centred products), so fitting is two aggregations over the
country-pair table however large the input. The forecast scores a few simple
predictors on past weeks and, for each test week, uses the one with the
lowest error on the weeks before it. Clustering uses Spark MLlib's KMeans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylanes.operators.flows import MEASURE
from skylanes.operators.joins import SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.operators.weeks import dated_flows, year_anchors
from skylanes.session import work_dir
from skylanes.sinks.layout import stage


def yearly_country_pairs(traffic: DataFrame) -> DataFrame:
    """``year, o, d, f``: yearly travellers between different non-NULL countries."""
    rows = traffic.where(
        F.col("year").isNotNull()
        & F.col("origin_country").isNotNull()
        & F.col("destination_country").isNotNull()
        & (F.col("origin_country") != F.col("destination_country"))
        & F.col(MEASURE).isNotNull()
    )
    return rows.groupBy("year", F.col("origin_country").alias("o"), F.col("destination_country").alias("d")).agg(
        F.sum(MEASURE).alias("f")
    )


def gravity_fit(traffic: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per year: ln F = k + alpha ln O(o) + beta ln I(d) by least squares over pairs with F > 0.

    O(o) and I(d) are the travellers a country sends and receives. Reports k,
    alpha, beta, r2 and the number of pairs; years with fewer than
    ``min_pairs`` pairs are left out, and a singular fit gives NULLs.
    """
    pairs = yearly_country_pairs(traffic)
    sent = pairs.groupBy("year", "o").agg(F.sum("f").alias("out"))
    received = pairs.groupBy("year", "d").agg(F.sum("f").alias("inn"))
    obs = (
        pairs.where(F.col("f") > 0)
        .join(sent, ["year", "o"])
        .join(received, ["year", "d"])
        .select("year", F.log("out").alias("x1"), F.log("inn").alias("x2"), F.log("f").alias("y"))
    )
    means = obs.groupBy("year").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my")
    )
    c = obs.join(means, "year").select(
        "year",
        (F.col("x1") - F.col("m1")).alias("a"),
        (F.col("x2") - F.col("m2")).alias("b"),
        (F.col("y") - F.col("my")).alias("c"),
    )
    s = c.groupBy("year").agg(
        F.sum(F.col("a") * F.col("a")).alias("saa"),
        F.sum(F.col("b") * F.col("b")).alias("sbb"),
        F.sum(F.col("a") * F.col("b")).alias("sab"),
        F.sum(F.col("a") * F.col("c")).alias("sac"),
        F.sum(F.col("b") * F.col("c")).alias("sbc"),
        F.sum(F.col("c") * F.col("c")).alias("scc"),
    )
    det = F.col("saa") * F.col("sbb") - F.col("sab") * F.col("sab")
    fit = s.join(means, "year").where(F.col("pairs") >= min_pairs)
    fit = fit.withColumn("alpha", F.when(det != 0, (F.col("sac") * F.col("sbb") - F.col("sbc") * F.col("sab")) / det))
    fit = fit.withColumn("beta", F.when(det != 0, (F.col("sbc") * F.col("saa") - F.col("sac") * F.col("sab")) / det))
    return fit.select(
        "year",
        (F.col("my") - F.col("alpha") * F.col("m1") - F.col("beta") * F.col("m2")).alias("k"),
        "alpha",
        "beta",
        F.when(F.col("scc") != 0, (F.col("alpha") * F.col("sac") + F.col("beta") * F.col("sbc")) / F.col("scc")).alias("r2"),
        "pairs",
    )


def _median_recent(weeks: int) -> F.Column:
    """Median of a pair's counts over the last ``weeks`` weeks, 0 for weeks without an edge."""
    values = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda i: F.coalesce(F.element_at("recent", i), F.lit(0)))
    ordered = F.array_sort(values)
    if weeks % 2:
        return F.element_at(ordered, (weeks + 1) // 2).cast("double")
    return (F.element_at(ordered, weeks // 2) + F.element_at(ordered, weeks // 2 + 1)) / 2.0


def forecast_next_week(
    traffic: DataFrame, calendar: DataFrame, test_weeks: int = 8, history_weeks: int = 52, validation_weeks: int = 8
) -> DataFrame:
    """Forecast each country pair's travellers for the last ``test_weeks`` dated weeks.

    For every target week and every pair with an edge in the ``history_weeks``
    before it, candidate predictors are computed from earlier weeks only: last
    week, means of the last 2, 4, 8 and 52 weeks, a last-week/4-week blend and
    medians of the last 3, 5 and 8 weeks (weeks without an edge count as 0;
    medians suit sparse series and ignore one-week spikes). For each test week the predictor with the lowest mean absolute
    error over the ``validation_weeks`` preceding target weeks is used; those
    errors also involve only weeks before the test week.
    """
    rows = traffic.where(
        F.col(MEASURE).isNotNull() & F.col("origin_country").isNotNull() & F.col("destination_country").isNotNull()
    )
    edges = dated_flows(rows, year_anchors(calendar), "admin0")
    edges = edges.select("week_start", "orig", "dest", "cnt")
    last = [
        r[0]
        for r in edges.select("week_start").distinct().orderBy(F.desc("week_start")).limit(test_weeks + validation_weeks).collect()
    ]
    spark = traffic.sparkSession
    targets = spark.createDataFrame([(d,) for d in last], "target date")
    tests = set(sorted(last, reverse=True)[:test_weeks])
    targets = targets.withColumn("is_test", F.col("target").isin(list(tests)))
    targets = bounded_broadcast(targets, SMALL_BROADCAST_ROWS)
    age = F.datediff("target", "week_start")
    hist = edges.join(targets, (age >= 7) & (age <= 7 * history_weeks))
    feats = hist.groupBy("target", "is_test", "orig", "dest").agg(
        F.sum(F.when(age == 7, F.col("cnt")).otherwise(0)).alias("l1"),
        F.sum(F.when(age <= 14, F.col("cnt")).otherwise(0)).alias("s2"),
        F.sum(F.when(age <= 28, F.col("cnt")).otherwise(0)).alias("s4"),
        F.sum(F.when(age <= 56, F.col("cnt")).otherwise(0)).alias("s8"),
        F.sum("cnt").alias("s52"),
        F.map_from_entries(
            F.collect_list(F.when(age <= 56, F.struct((age / 7).cast("int").alias("k"), F.col("cnt").alias("v"))))
        ).alias("recent"),
    )
    actual = edges.select(F.col("week_start").alias("target"), "orig", "dest", F.col("cnt").alias("actual"))
    feats = feats.join(actual, ["target", "orig", "dest"], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    values = {
        "last_week": F.col("l1").cast("double"),
        "mean_2": F.col("s2") / 2.0,
        "mean_4": F.col("s4") / 4.0,
        "mean_8": F.col("s8") / 8.0,
        "blend_1_4": (F.col("l1") + F.col("s4") / 4.0) / 2.0,
        "mean_52": F.col("s52") / float(history_weeks),
        "median_3": _median_recent(3),
        "median_5": _median_recent(5),
        "median_8": _median_recent(8),
    }
    cands = feats.select(
        "target",
        "is_test",
        "orig",
        "dest",
        "actual",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pref"), F.lit(n).alias("model"), v.alias("pred")) for i, (n, v) in enumerate(values.items())])
        ).alias("c"),
    ).select("target", "is_test", "orig", "dest", "actual", "c.pref", "c.model", "c.pred")
    errors = cands.groupBy("target", "pref").agg(
        F.sum(F.abs(F.col("pred") - F.col("actual"))).alias("err"), F.count(F.lit(1)).alias("n")
    )
    test_df = bounded_broadcast(spark.createDataFrame([(d,) for d in sorted(tests)], "test date"), SMALL_BROADCAST_ROWS)
    gap = F.datediff("test", "target")
    scored = (
        errors.join(test_df, (gap >= 7) & (gap <= 7 * validation_weeks))
        .groupBy("test", "pref")
        .agg((F.sum("err") / F.sum("n")).alias("mae"))
    )
    best = scored.withColumn("_r", F.row_number().over(Window.partitionBy("test").orderBy("mae", "pref"))).where(
        F.col("_r") == 1
    )
    chosen = bounded_broadcast(best.select(F.col("test").alias("target"), F.col("pref").alias("chosen")), SMALL_BROADCAST_ROWS)
    # A test week with no earlier target week to score on uses last week's count (preference 0).
    picked = (
        cands.where(F.col("is_test"))
        .join(chosen, "target", "left")
        .where(F.col("pref") == F.coalesce(F.col("chosen"), F.lit(0)))
    )
    return picked.select(
        F.col("target").alias("week_start"),
        "orig",
        "dest",
        F.greatest(F.col("pred"), F.lit(0.0)).alias("predicted"),
        F.col("actual").cast("bigint").alias("actual"),
    )


def seasonal_shapes(traffic: DataFrame) -> DataFrame:
    """``country, w<week> ..., travellers``: each country's share of outbound travellers per provider week.

    Every week number in the data has a column. A year's shares are taken
    first and then averaged over the years, so that one huge year does not
    hide the season.
    """
    rows = traffic.dropna(subset=["origin_country", "year", "week", MEASURE])
    sums = rows.groupBy(F.col("origin_country").alias("country"), "year", "week").agg(F.sum(MEASURE).alias("n"))
    sums = stage(sums, work_dir(traffic.sparkSession, "seasons"))
    weeks = sorted(r.week for r in sums.select("week").distinct().collect())
    if not weeks:
        return traffic.sparkSession.createDataFrame([], "country string, w1 double, travellers bigint")
    years = sums.groupBy("country", "year").agg(F.sum("n").alias("total")).where("total > 0")
    shares = sums.join(years, ["country", "year"]).withColumn("share", F.col("n") / F.col("total"))
    totals = years.groupBy("country").agg(F.count("*").alias("years"), F.sum("total").alias("travellers"))
    table = shares.groupBy("country").pivot("week", weeks).agg(F.sum("share")).join(totals, "country")
    columns = [(F.coalesce(F.col(f"`{w}`"), F.lit(0.0)) / F.col("years")).alias(f"w{w}") for w in weeks]
    return table.select("country", *columns, "travellers")


def cluster_shapes(shapes: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """KMeans on weekly share vectors: ``country, cluster, peak_week, travellers``.

    Square roots of the shares are compared, so that a single large week does
    not decide the distance alone.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cols = [c for c in shapes.columns if c not in ("country", "travellers")]
    roots = shapes.withColumns({f"_{c}": F.sqrt(c) for c in cols})
    vectors = VectorAssembler(inputCols=[f"_{c}" for c in cols], outputCol="features").transform(roots)
    n = shapes.count()
    if n > 1:
        clustered = KMeans(k=max(2, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors).transform(vectors)
    else:  # nothing to tell apart
        clustered = vectors.withColumn("cluster", F.lit(0))
    highest = F.greatest(*[F.col(c) for c in cols], F.lit(0.0))
    peak = F.coalesce(*[F.when(F.col(c) == highest, int(c[1:])) for c in cols])
    return clustered.select(
        "country", F.col("cluster").cast("int").alias("cluster"), peak.cast("int").alias("peak_week"), "travellers"
    )

"""Scale safeguards: the shuffle-join path beyond the broadcast bound, and split weekly files."""

from __future__ import annotations

import os

from skylanes.operators import flows as fl
from skylanes.operators import joins
from skylanes.sinks import edges as sk
from skylanes.sources.tables import read_table
from tests.support import assert_same_rows, data_dir, spark_rows


def test_lookup_over_bound_uses_shuffle_join_with_same_result(spark):
    d = data_dir("sf0.001")
    traffic, admins = read_table(spark, d, "traffic_extract"), read_table(spark, d, "airport_admins")
    small = fl.od_flows(traffic, "admin1", admins)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = fl.od_flows(traffic, "admin1", admins, max_lookup_rows=1)
        plan = big._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert_same_rows(spark_rows(big), spark_rows(small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_bound_check_counts_at_most_bound_plus_one(spark):
    df = spark.range(10)
    assert joins.bounded_broadcast(df, 9) is df
    assert joins.bounded_broadcast(df, 10) is not df


def test_week_spread_over_several_files_reads_back_whole(spark, scratch):
    d = data_dir("sf0.01")
    from skylanes.plans import flows as fj

    edges = fj.weekly_edges(spark, d)
    sk.write_weekly_edges(edges, scratch, files_per_week=3)
    local = scratch.removeprefix("file:")
    for week in os.listdir(local):
        if week.startswith("week_start="):
            parts = [f for f in os.listdir(os.path.join(local, week)) if f.endswith(".csv")]
            assert 1 <= len(parts) <= 3
    back = sk.read_weekly_edges(spark, scratch).select("week_start", "orig", "dest", "cnt")
    assert_same_rows(spark_rows(back), spark_rows(edges))

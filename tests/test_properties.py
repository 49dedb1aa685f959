"""Properties of the level flows on generated extracts, checked against plain Python."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skylanes.operators import flows as fl
from tests import fixtures as fx
from tests.support import assert_same_rows, data_dir, spark_rows

# Made-up codes: a few clean ones, one with a trailing space, one lower-case, and NULL.
AIRPORTS = st.sampled_from(["AAA", "BBB", "CCC", "DDD", "AAA ", "bbb", None])
COUNTRIES = st.sampled_from(["XA", "XB", "NA", None])
MEASURES = st.one_of(st.none(), st.integers(min_value=0, max_value=50))
TRIPS = st.lists(st.tuples(AIRPORTS, COUNTRIES, AIRPORTS, COUNTRIES, MEASURES), min_size=0, max_size=25)
LOOKUP = st.lists(
    st.tuples(st.sampled_from(["AAA", "BBB", "CCC", "DDD"]), st.sampled_from(["a1", "a2", None])), max_size=8
)


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def _expected(trips, lookup_rows, level):
    groups = defaultdict(list)
    for o_air, o_cty, d_air, d_cty, m in trips:
        if level == "admin0":
            groups[(o_cty, d_cty)].append(m)
            continue
        for code_o, id_o in lookup_rows:
            if code_o != o_air:
                continue
            for code_d, id_d in lookup_rows:
                if code_d == d_air:
                    groups[(id_o, id_d)].append(m)
    return [(o, d, _sum(ms)) for (o, d), ms in groups.items()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trips=TRIPS, lookup_rows=LOOKUP)
def test_level_flows_match_brute_force(spark, trips, lookup_rows):
    traffic = fx.sample_traffic(spark, trips)
    admins = spark.createDataFrame(
        [(c, None, i, None, None, None, None) for c, i in lookup_rows],
        "iata_code string, id_0 string, id_1 string, id_2 string, id_3 string, id_4 string, id_5 string",
    )
    for level in ("admin0", "admin1"):
        got = spark_rows(fl.od_flows(traffic, level, admins).select("orig", "dest", "cnt"))
        assert_same_rows(got, _expected(trips, lookup_rows, level))


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.001")
    from skylanes.plans import flows as fj

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(fj.od_admin1(spark, d).repartition(5))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = spark_rows(fj.od_admin1(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def test_country_total_equals_input_total(spark):
    d = data_dir("sf0.01")
    from skylanes.plans import flows as fj
    from tests.support import duckdb_rows

    total = fj.od_admin0(spark, d).agg({"cnt": "sum"}).first()[0]
    assert total == duckdb_rows("SELECT sum(traffic_estimation) FROM traffic_extract", d)[0][0]

"""Undone loads and merged re-deliveries on small made-up deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from skylanes.operators.redeliveries import without_repeats
from skylanes.plans import corrections, incremental
from skylanes.sinks.load_state import LEDGER_SCHEMA, LoadState
from tests import fixtures
from tests.support import assert_same_rows, spark_rows
from tests.test_folders import WEEKS, listing, trips


def load(spark, state, months, rows):
    return incremental.load_pending(spark, state, "admin0", listing(spark, months), rows, None, fixtures.sample_calendar(spark))


def published(spark, state):
    return spark_rows(incremental.read_published(spark, state, "admin0"))


def two_loads(spark, state):
    """January, then February with a late row for January's week and one for a week of its own."""
    one, two = trips(spark, 1, "2015_01"), trips(spark, 1, "2015_02", 4).unionByName(trips(spark, 6, "2015_02", 5))
    load(spark, state, ["2015_01"], one)
    load(spark, state, ["2015_01", "2015_02"], one.unionByName(two))
    return one.unionByName(two)


def test_undo_restores_the_weeks_and_frees_the_files(spark, scratch):
    state = LoadState(scratch)
    rows = two_loads(spark, state)
    both = published(spark, state)
    assert spark_rows(corrections.undo_load(spark, state)) == [(WEEKS[0], "US", "UA", 3)]
    assert published(spark, state) == [(WEEKS[0], "US", "UA", 3)]
    assert [r.run_id for r in state.read_ledger(spark).collect()] == [1]
    assert corrections.undo_load(spark, state, run=2).count() == 0  # a second time changes nothing
    assert published(spark, state) == [(WEEKS[0], "US", "UA", 3)]
    load(spark, state, ["2015_01", "2015_02"], rows)
    assert_same_rows(published(spark, state), both)
    assert sorted(r.run_id for r in state.read_ledger(spark).collect()) == [1, 3]


def test_undo_stopped_before_its_mark_and_run_again(spark, scratch, monkeypatch):
    state = LoadState(scratch)
    two_loads(spark, state)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(corrections.sk, "write_empty_list", stop)
        with pytest.raises(RuntimeError):
            corrections.undo_load(spark, state)
    corrections.undo_load(spark, state)
    assert published(spark, state) == [(WEEKS[0], "US", "UA", 3)]


def test_files_of_another_load_stay(spark, scratch):
    state = LoadState(scratch)
    two_loads(spark, state)
    # Made up: a third load that holds February's file again.
    again = [(99, 3, "admin0", "t_W_2015_02.csv.gz", dt.datetime(2016, 1, 1))]
    spark.createDataFrame(again, LEDGER_SCHEMA).write.mode("append").parquet(state.ledger)
    both = published(spark, state)
    assert corrections.undo_load(spark, state, run=2).count() == 0
    assert_same_rows(published(spark, state), both)
    spark.createDataFrame([(3,)], "run_id bigint").write.mode("append").parquet(state.runs)
    corrections.undo_load(spark, state, run=3)
    assert published(spark, state) == [(WEEKS[0], "US", "UA", 3)]


def test_undo_refuses_what_it_cannot_undo(spark, scratch):
    state = LoadState(scratch)
    assert corrections.undo_load(spark, state).count() == 0
    adopted = [(1, 7, "admin0", "t_W_2015_02.csv.gz", dt.datetime(2016, 1, 1))]
    spark.createDataFrame(adopted, LEDGER_SCHEMA).write.parquet(state.ledger)
    with pytest.raises(ValueError, match="load 7"):
        corrections.undo_load(spark, state)
    with pytest.raises(ValueError):
        corrections.undo_load(spark, state, "admin9")


def test_overlap_counts_once_and_repeats_stay(spark, scratch):
    def file(name, cnt, copies):
        rows = trips(spark, 1, "2015_01", cnt).selectExpr("* EXCEPT (source_file)", f"'{name}' AS source_file")
        return rows.selectExpr("*", f"explode(sequence(1, {copies})) AS _copy").drop("_copy")

    rows = [("a.csv.gz", 1, 2), ("a_r2.csv.gz", 1, 1), ("a_r2.csv.gz", 10, 3), ("a_r3.csv.gz", 10, 1), ("b.csv", 100, 2), ("c_r2.csv", 1000, 1)]
    traffic = file(*rows[0])
    for row in rows[1:]:
        traffic = traffic.unionByName(file(*row))
    found = corrections.merge_redeliveries(spark, traffic, fixtures.sample_calendar(spark), output=scratch)
    assert spark_rows(found) == [(WEEKS[0], "US", "UA", 2 * 1 + 3 * 10 + 2 * 100 + 1000)]
    assert corrections.merge_redeliveries(spark, traffic.limit(0), fixtures.sample_calendar(spark)).count() == 0


def test_only_redelivered_lines_are_digested(spark):
    """The line digest stands above the join that picks re-delivered files, so other lines never pay for it."""
    rows = trips(spark, 1, "2015_01")
    plan = without_repeats(rows)._jdf.queryExecution().optimizedPlan().toString()
    digest = next(line for line in plan.splitlines() if "sha2" in line)
    join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert plan.index(digest) < plan.index(join)

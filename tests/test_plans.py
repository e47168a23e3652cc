"""Plan shape: no Python in the billing plan, no Cartesian product on the
feed, the month filter reaches the Parquet scan, and consecutive ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.ids import consecutive_ids
from farebox.operators import billing as B
from farebox.operators.journeys import _flag_known_riders, _stateless, distinct_requests
from farebox.operators.riders import list_station_near_user
from farebox.plans import billing_jobs
from farebox.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_billing_plan(spark, small):
    t = load_tables(spark, small)
    amounts = B.rider_month_amounts(t["journey"], t["rider"], t["station"], t["fare_zone"], t["subscription"],
                                    t["offer"], t["contract"], t["service"], [(2024, 11)], dt.date(2025, 1, 15))
    plan = _plan(amounts)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan
    assert "PushedFilters: [IsNotNull(time_start), GreaterThanOrEqual(time_start" in plan


def test_consecutive_ids(spark):
    df = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5000 as long) as k").repartition(13)
    out = consecutive_ids(df, ["k"], 100, "id", ranges=7).collect()
    assert sorted((r.k, r.id) for r in out) == [(k, 100 + k) for k in range(5000)]


def test_admission_plans_stay_partitioned(spark, small):
    from pyspark.sql import functions as F

    from farebox.operators import journeys as J

    t = load_tables(spark, small, ["journey", "rider", "station"])
    flagged = J._stateless(J.distinct_requests(t["journey"]), t["rider"], t["station"])
    cands = flagged.where(F.col("_early").isNull() & F.col("_proper") & F.col("_stations_ok")).select(
        "seq", "email", "time_start", "time_end", "s_us", "e_us", "station_start", "station_end",
        F.lit(False).alias("pre"))
    for df in (flagged, J._replay(cands)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_riders_are_not_repeated_to_recognise_them(spark, small):
    t = load_tables(spark, small, ["journey", "rider"])
    plan = _flag_known_riders(distinct_requests(t["journey"]), t["rider"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan


def test_amounts_are_priced_once_for_all_uses(spark, small, out_dir):
    asked = spark.createDataFrame([(1, "nobody@example.org", 2024, 11)], "seq long, email string, year int, month int")
    billing_jobs.bill_requests_job(spark, small, asked, out_dir=out_dir)
    amounts = spark.read.parquet(f"{out_dir}/amounts")
    november = {(r.email, r.total_amount) for r in amounts.where("year = 2024 and month = 11").collect()}
    assert november == {(r.email, r.total_amount) for r in billing_jobs.rider_amounts_for_month(spark, small).collect()}


def test_feed_is_shuffled_once_before_it_is_judged(spark, small):
    t = load_tables(spark, small, ["journey", "rider", "station"])
    plan = _plan(_stateless(t["journey"].withColumn("pre", F.lit(False)), t["rider"], t["station"]))
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning(seq" not in plan
    assert "Exchange hashpartitioning(email" not in plan


def test_feed_goes_to_python_once(spark, small):
    # Recognising riders and deciding slots share one pass, so the sorted rows reach it straight from Spark.
    t = load_tables(spark, small, ["journey", "rider", "station"])
    assert "MapInArrow" not in _plan(_stateless(t["journey"].withColumn("pre", F.lit(False)), t["rider"], t["station"]))


def test_prefix_figures_are_not_shuffled(spark, small):
    t = load_tables(spark, small)
    spans, _ = B.priced_spans(t["journey"], t["rider"], t["station"], t["fare_zone"], t["subscription"], t["offer"], None)
    joins = [line for line in spans._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    # From the top: the four joins to the prefix figures, then the one to the subscriptions.
    assert [any(f"_{k}_z" in line for k in ("lo", "hi", "f", "t")) for line in joins[:5]] == [True] * 4 + [False]


def test_rows_are_shuffled_once_to_number_them(spark):
    numbered = consecutive_ids(spark.range(100).selectExpr("id % 7 as a", "id as k"), ["a", "k"], 1, "n")
    assert "row_number" not in _plan(numbered)
    assert [r.n for r in numbered.orderBy("a", "k").collect()] == list(range(1, 101))


def test_riders_are_shuffled_before_their_stations_are_added(spark, small):
    t = load_tables(spark, small, ["rider", "station"])
    plan = _plan(list_station_near_user(t["rider"], t["station"]))
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning(email" not in plan

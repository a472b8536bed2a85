"""Laws of the report's measures, approximation bounds and plan shape."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from builders import example_inputs
from crossgrowth.config import ReportConfig
from crossgrowth.functions.columns import join_lists, list_parts, starts_with_any
from crossgrowth.plans import jobs
from crossgrowth.plans.report import ReportPlan
from crossgrowth.sources.tables import Inputs


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_own_plus_shared_is_all_units(spark, data_dir):
    df = jobs.own_and_shared_volume(spark, os.path.join(data_dir, "sf0.01"))
    t = jobs.cluster_unit_totals(spark, os.path.join(data_dir, "sf0.01"))
    j = df.join(t, ["cluster_key", "cluster_id"]).filter(F.col("own_ty").isNotNull() & F.col("shared_ty").isNotNull())
    bad = j.filter(F.col("own_ty") + F.col("shared_ty") != F.col("unit1_ty") + F.col("unit2_ty") + F.col("unit3_ty"))
    assert j.count() > 0 and bad.count() == 0


def test_report_growth_is_ty_minus_ly(spark, data_dir):
    r = jobs.shared_growth_report(spark, os.path.join(data_dir, "sf0.01"))
    cond = F.lit(False)
    for m in ("territory", "own", "unit1", "unit2", "unit3", "shared"):
        cond = cond | (F.col(f"{m}_growth") != F.col(f"{m}_ty") - F.col(f"{m}_ly"))
    assert r.count() > 0 and r.filter(cond).count() == 0


def test_qualification_reps_split_between_report_and_not_sharing(spark, data_dir):
    p = jobs.plan(spark, os.path.join(data_dir, "sf0.01"))
    q = {r[0] for r in p.qualification.select("rep_id").where("rep_id is not null").collect()}
    in_report = {r[0] for r in p.report.select("rep_id").distinct().collect()}
    not_sharing = {r[0] for r in p.reps_not_sharing().select("rep_id").collect()}
    assert in_report <= q and not (in_report & not_sharing) and (in_report | not_sharing) == q


def test_lists_do_not_depend_on_partitioning(spark, data_dir):
    sales = Inputs(spark, os.path.join(data_dir, "sf0.01")).cluster_sales

    def lists(df):
        names = {"l": "customer_name"}
        rows = join_lists(list_parts(df, ["cluster_key"], names), ["cluster_key"], names).collect()
        return sorted((repr(r[0]), r[1]) for r in rows)

    assert lists(sales) == lists(sales.repartition(17, "account_id")) == lists(sales.repartition(3))


def test_rows_outside_the_window_change_nothing(spark):
    from builders import EXAMPLE_SALES, sale
    base = ReportPlan(example_inputs(spark), ReportConfig(as_of=__import__("datetime").date(2000, 4, 3)))
    extra = EXAMPLE_SALES + [sale(2, "ACC1", 1, "CL1", "TRS", "Zinc Cafe", 200030, 500, 500),
                             sale(3, "ACC3", 1, "CL1", "LCC", "Zinc Grill", 199801, 500, 500)]
    more = ReportPlan(example_inputs(spark, sales=extra), base.config)
    assert base.report.collect() == more.report.collect()


def test_approx_accounts_within_bounds(spark, data_dir):
    sales = Inputs(spark, os.path.join(data_dir, "sf0.1")).cluster_sales
    approx = jobs.approx_cluster_accounts(spark, os.path.join(data_dir, "sf0.1"))
    exact = (sales.filter("cluster_key is not null and unit_id is not null").groupBy("cluster_key", "unit_id")
             .agg(F.count_distinct("account_id").alias("exact")))
    j = approx.join(exact, ["cluster_key", "unit_id"], "full")
    assert j.filter("accounts is null or exact is null").count() == 0
    assert j.filter("exact <= 100 and accounts <> exact").count() == 0
    assert j.filter("abs(accounts - exact) > 0.05 * exact").count() <= max(1, j.count() // 20)


def test_quantiles_rank_within_one_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    q = jobs.rep_growth_quantiles(spark, folder).collect()
    growth = jobs.rep_qualification(spark, folder).filter("growth is not null")
    for row in q:
        vals = sorted(float(r[0]) for r in growth.filter(
            F.col("region_name").eqNullSafe(F.lit(row["region_name"]))).select("growth").collect())
        n = len(vals)
        assert row["reps"] == n
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            v = row[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (row["region_name"], name)


def test_report_plan_has_no_python_or_cartesian(spark, data_dir):
    text = _plan_text(jobs.shared_growth_report(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(week_id), In(week_id" in text or "In(week_id" in text


def test_prefix_filter_equals_first_letter_test(spark):
    # Made-up unit names, including NULL, empty, lower case and multi-byte first letters.
    names = ["Butcher", "Fresh", "fresh", "", None, "B", "F", "General", "Ébène", "ßeta", "BF", " Fresh"]
    df = spark.createDataFrame([(n,) for n in names], "unit_name string")
    got = df.select("unit_name", starts_with_any("unit_name", ("B", "F")).alias("p"),
                    F.substring("unit_name", 1, 1).isin("B", "F").alias("q")).collect()
    assert all(r["p"] == r["q"] for r in got)
    assert sum(bool(r["p"]) for r in got) == 5

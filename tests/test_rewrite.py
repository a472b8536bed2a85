"""The report's aggregate-first rollup equals the row-level chain it replaces."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from crossgrowth import config as C
from crossgrowth.functions.columns import join_lists, list_parts, col_volume, sum_if
from crossgrowth.operators import clusters as CL
from crossgrowth.operators import reps as RP
from crossgrowth.plans import jobs
from builders import ordered_distinct_list


def literal_rollup(p):
    """Row level: attributed sales right-joined to totals on the key, window max, filter, group."""
    attributed = RP.attribute_reps(p.window_sales, p.eligible, p.inputs.assignment, p.inputs.territory,
                                   dedupe=True, counted="counted")
    totals = p.totals.withColumnRenamed("cluster_key", "t_key").withColumnRenamed("cluster_id", "t_id")
    joined = attributed.join(totals, F.col("cluster_key") == F.col("t_key"), "right")
    by_key = Window.partitionBy("t_key")
    # A sale meets every totals row of its key, but its volume counts at one of them.
    once = F.col("t_id").eqNullSafe(F.min("t_id").over(by_key)) & F.col("counted")
    spread = joined.withColumns({m: F.max(m).over(by_key) for m in CL.MEASURES} | {"once": once})
    scoped = spread.filter(
        (F.col("unit_id").isin(list(C.REPORTED_UNITS)) & F.col("account_type").isin(list(C.LOCAL_ACCOUNT_TYPES)))
        | F.col("cluster_key").isNull())
    rows = (scoped.withColumn("cluster_id", F.coalesce(F.col("cluster_id"), F.col("t_id")))
            .withColumn("volume", col_volume())
            .filter(F.col("rep_id").isNotNull()))
    return (rows.groupBy("unit_name", "unit_id", "cluster_id", "cluster_key", "rep_id")
            .agg(F.max("region_id").alias("region_id"), F.max("rep_name").alias("rep_name"),
                 F.max("manager").alias("manager"),
                 ordered_distinct_list("account_id", "account_id").alias("account_ids"),
                 ordered_distinct_list("account_type", "account_id").alias("account_types"),
                 ordered_distinct_list(F.upper("customer_name"), "account_id").alias("customer_names"),
                 sum_if(F.col("once") & (F.col("period") == F.lit("TY")), F.col("volume")).alias("rep_ty"),
                 sum_if(F.col("once") & (F.col("period") == F.lit("LY")), F.col("volume")).alias("rep_ly"),
                 *[F.max(m).alias(m) for m in CL.MEASURES]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_equals_row_level_chain(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    p = jobs.plan(spark, path)
    got = p.rollup
    expected = literal_rollup(p).select(*got.columns)
    a, b = Counter(oracle.rows_of(got)), Counter(oracle.rows_of(expected))
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])
    assert sum(a.values()) > 0


def reps_of_sale(sale, dashboard, assigned, territories):
    """All reps that a sale is credited to: a source is asked where an earlier one leaves the id open."""
    found, unsettled = set(), True
    reported = sale.unit_id in C.REPORTED_UNITS
    for ids in (dashboard.get((sale.account_id, sale.week_id)),
                assigned.get(sale.account_id) if reported else None,
                territories.get(sale.account_id) if reported else None):
        if unsettled and ids:
            found |= {i.upper() for i in ids if i is not None}
            unsettled = None in ids
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rep_volume_counts_each_raw_sale_once(spark, data_dir, folder):
    """Sums the raw sales in plain Python: accounts with two assigned reps, and keys with two ids, count once."""
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    p = jobs.plan(spark, path)

    def lookup(df, *keys):
        found = {}
        for r in df.select(*keys, "rep_id").distinct().collect():
            found.setdefault(r[0] if len(keys) == 1 else tuple(r[:-1]), set()).add(r.rep_id)
        return found

    reps = (lookup(p.eligible, "account_id", "week_id"), lookup(p.inputs.assignment, "account_id"),
            lookup(p.inputs.territory, "account_id"))
    expected, several = Counter(), 0
    for sale in p.window_sales.filter("cluster_key IS NOT NULL").collect():
        if sale.unit_id in C.REPORTED_UNITS and sale.account_type in C.LOCAL_ACCOUNT_TYPES:
            for rep in reps_of_sale(sale, *reps):
                expected[sale.cluster_key, rep, sale.period] += (sale.pieces if sale.unit_id == 3 else sale.cases) or 0
            several += len(reps[1].get(sale.account_id, ())) > 1
    got = {}
    for r in p.rollup.groupBy("cluster_key", "rep_id").agg(F.sum("rep_ty").alias("TY"), F.sum("rep_ly").alias("LY")).collect():
        got |= {(r.cluster_key, r.rep_id, year): r[year] or 0 for year in ("TY", "LY")}
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in expected.items() if v}
    assert several
    two = p.totals.groupBy("cluster_key").count().filter("count > 1 AND cluster_key IS NOT NULL").collect()
    assert {r.cluster_key for r in two} & {k[0] for k in got}


def test_lists_of_a_large_group_take_seconds(spark):
    n = 50_000
    sales = spark.range(n).selectExpr("1 AS k", "lpad(id, 6, '0') AS account_id", "concat('c', id) AS name")
    start = time.monotonic()
    lists = {"accounts": "account_id", "names": "name"}
    row = join_lists(list_parts(sales, ["k"], lists), ["k"], lists).first()
    assert row.names.count("c") == n and time.monotonic() - start < 20

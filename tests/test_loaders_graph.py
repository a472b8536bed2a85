"""Loaders quarantine unusable rows and fail on bad schemas; components match union-find."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import calendars, frame
from crossgrowth.operators import graph
from crossgrowth.operators.graph import cluster_key_id_components, connected_components
from crossgrowth.sources import loaders
from crossgrowth.sources.tables import SchemaMismatch, conform
from crossgrowth.sources.schemas import CLUSTER_SALES

T0 = dt.datetime(2000, 4, 2)


def _sale(account, unit_id, week_id):
    return ("Fresh", unit_id, 1, account, "CL1", 1, "TRS", "Name", None, "Lead", week_id,
            Decimal("1.00"), Decimal("2.00"), T0)


def test_load_quarantines_with_reasons(spark, scratch):
    # Made-up rows: one good, and one for each rejection rule.
    rows = [_sale("A1", 2, 200010), _sale(None, 2, 200010), _sale("A3", 2, None),
            _sale("A4", 2, 209999), _sale("A5", 7, 200010), _sale("A6", None, 200010),
            _sale("A1", 2, 200010)]
    feed = frame(spark, "cluster_week_sale", rows)
    _, weeks = calendars(spark)
    target = f"{scratch}/t"
    result = loaders.load_feed(spark, feed, "cluster_week_sale", weeks, target)
    assert (result.accepted_rows, result.rejected_rows) == (3, 4)
    reasons = sorted(r[0] for r in result.rejected.select("reject_reason").collect())
    assert reasons == ["missing account_id", "missing week_id", "unknown unit_id", "week_id not in calendar"]
    assert sorted(r[0] for r in result.accepted.select("account_id").collect()) == ["A1", "A1", "A6"]
    assert result.accepted.columns == [f.name for f in CLUSTER_SALES.fields]
    # Each status folder reads as a table of its own; accepted rows are partitioned by week.
    accepted = spark.read.parquet(loaders.status_table(target, loaders.ACCEPTED))
    assert {r[0] for r in accepted.select("week_id").distinct().collect()} == {200010}
    assert accepted.count() == 3
    quarantine = spark.read.parquet(loaders.status_table(target, loaders.REJECTED))
    assert quarantine.count() == 4 and "reject_reason" in quarantine.columns


def test_load_without_rejects_and_rerun(spark, scratch):
    # Made-up rows, all acceptable; a rerun replaces the earlier load.
    feed = frame(spark, "cluster_week_sale", [_sale("A1", 2, 200010), _sale("A2", 3, 200011)])
    _, weeks = calendars(spark)
    target = f"{scratch}/t"
    loaders.load_feed(spark, feed, "cluster_week_sale", weeks, target)
    result = loaders.load_feed(spark, feed, "cluster_week_sale", weeks, target)
    assert (result.accepted_rows, result.rejected_rows) == (2, 0)
    assert result.rejected.count() == 0
    assert sorted(r[0] for r in result.accepted.select("week_id").collect()) == [200010, 200011]


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "unit_id int, account_id string")
    with pytest.raises(SchemaMismatch):
        conform(df, CLUSTER_SALES, "cluster_week_sale")


def test_uncastable_value_fails(spark):
    cols = [f.name for f in CLUSTER_SALES.fields]
    df = spark.createDataFrame([tuple("not a number" if c == "unit_id" else None for c in cols)],
                               ", ".join(f"{c} string" for c in cols))
    with pytest.raises(Exception):
        conform(df, CLUSTER_SALES, "cluster_week_sale").collect()


def test_reference_load_rejects_repeated_calendar_day(spark):
    days, _ = calendars(spark)
    twice = days.unionByName(days.limit(1))
    with pytest.raises(loaders.NotUnique):
        loaders.check_unique(twice, "day", "fiscal_day")


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_on_long_chains_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:04d}" for i in range(400)]
    order = nodes[:]
    rnd.shuffle(order)
    # Long paths in random order need many label-propagation steps.
    edges = [(order[i], order[i + 1]) for i in range(0, 150)] + \
            [(order[i], order[i + 1]) for i in range(160, 300)] + \
            [(rnd.choice(nodes[300:]), rnd.choice(nodes[300:])) for _ in range(40)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame([(n,) for n in nodes], "node string")).collect()}
    assert got == _union_find(edges, nodes)


def test_key_id_groups_count_keys_and_ids(spark):
    cols = [f.name for f in CLUSTER_SALES.fields]

    def row(key, cid):
        return tuple(key if c == "cluster_key" else cid if c == "cluster_id" else None for c in cols)

    sales = spark.createDataFrame([row(1, "A"), row(2, "A"), row(2, "B"), row(3, None), row(None, "C")],
                                  CLUSTER_SALES)
    mapping = spark.createDataFrame([("x", 4, "B"), ("y", 5, "D")], "account_id string, cluster_key bigint, "
                                                                    "cluster_id string")
    got = {r["cluster_key"]: (r["group_key"], r["group_keys"], r["group_ids"])
           for r in cluster_key_id_components(sales, mapping).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 4: (1, 3, 2), 3: (3, 1, 0), 5: (5, 1, 1)}


def test_component_rounds_leave_no_table_on_the_driver(spark):
    edges = spark.range(1, 200).select((F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    for stars in (graph._large_star(edges), graph._small_star(edges)):
        stars.collect()
        assert "BroadcastExchange" not in stars._jdf.queryExecution().executedPlan().toString()

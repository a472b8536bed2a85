"""Drill-downs, outer reconciliation, grain collapse and qualification against brute force.

Each check recomputes a stage in plain Python from the collected rows of the
stage before it, on the sf0.01 tables and on the odd tables (NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import oracle
from crossgrowth.operators import clusters as CL
from crossgrowth.plans import jobs
from crossgrowth.plans import report as RE

FOLDERS = ["sf0.01", "odd"]
JOIN_KEYS = ("cluster_key", "unit_id", "rep_id")


def _path(data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def dicts(df):
    return [r.asDict() for r in df.collect()]


def multiset(rows, cols):
    return Counter(tuple(oracle._norm(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module", params=FOLDERS)
def stages(request, spark, data_dir):
    p = jobs.plan(spark, _path(data_dir, request.param))
    return p, dicts(p.report)


def test_filter_report_equals_python_filter(stages):
    p, report = stages
    assert report
    cols = list(RE.REPORT_COLUMNS)
    some_cluster = next(r["cluster_id"] for r in report if r["cluster_id"] is not None)
    some_rep = next(r for r in report if r["rep_name"] is not None)
    cases = [
        ({"qualified_only": True}, lambda r: r["qualified"] is True),
        ({"clusters": [some_cluster]}, lambda r: r["cluster_id"] == some_cluster),
        ({"units": ["FP"]}, lambda r: r["unit"] == "FP"),
        ({"rep_ids": [some_rep["rep_id"]], "qualified_only": True},
         lambda r: r["rep_id"] == some_rep["rep_id"] and r["qualified"] is True),
        ({"rep_names": [some_rep["rep_name"].lower()]},
         lambda r: r["rep_name"] is not None and r["rep_name"].upper() == some_rep["rep_name"].upper()),
    ]
    for kwargs, keep in cases:
        got = RE.filter_report(p.report, **kwargs).collect()
        assert multiset([r.asDict() for r in got], cols) == multiset([r for r in report if keep(r)], cols), kwargs


@pytest.mark.parametrize("how", ["full", "right"])
def test_outer_reconciliation_keeps_roster_only_rows(stages, how):
    p, _ = stages
    rollup, roster = dicts(p.rollup), dicts(p.roster)
    by_key = defaultdict(list)
    for s in roster:
        if all(s[k] is not None for k in JOIN_KEYS):
            by_key[tuple(s[k] for k in JOIN_KEYS)].append(s)
    pairs, matched_roster = 0, set()
    unmatched_rollup = 0
    for r in rollup:
        hits = by_key.get(tuple(r[k] for k in JOIN_KEYS), []) if all(r[k] is not None for k in JOIN_KEYS) else []
        pairs += len(hits)
        matched_roster.update(id(s) for s in hits)
        unmatched_rollup += not hits
    roster_only = [s for s in roster if id(s) not in matched_roster]
    out = dicts(p.reconciled(how))
    expected = pairs + len(roster_only) + (unmatched_rollup if how == "full" else 0)
    assert len(out) == expected
    # Roster-only rows carry the roster's fields and no volumes.
    only = [r for r in out if r["rollup_rep_id"] is None]
    assert len(only) == len(roster_only) + (sum(r["rep_id"] is None for r in rollup) if how == "full" else 0)
    for r in only:
        if r["roster_rep_id"] is not None:
            assert r["naming_source"] == "SC Dash." and r["rep_ty"] is None and r["unit2_ty"] is None


def test_collapse_is_grouped_maxima(stages):
    p, _ = stages
    named = dicts(p.named())
    zero = Decimal("0.00")
    groups = defaultdict(list)
    for r in named:
        groups[tuple(r[k] for k in RE.GRAIN_KEYS)].append(r)
    expected = []
    for key, rows in groups.items():
        row = dict(zip(RE.GRAIN_KEYS, key))
        for c in ("manager", "account_ids", "account_types", "customer_names"):
            vals = [r[c] for r in rows if r[c] is not None]
            row[c] = max(vals) if vals else None
        for c in ("rep_ty", "rep_ly", *CL.MEASURES):
            row[c] = max(zero if r[c] is None else r[c] for r in rows)
        expected.append(row)
    got = dicts(p.collapsed)
    cols = list(expected[0]) if expected else []
    assert multiset(got, cols) == multiset(expected, cols)


def test_attach_qualification_is_inner_join_on_rep(stages):
    p, _ = stages
    collapsed, qual = dicts(p.collapsed), dicts(p.qualification)
    by_rep = defaultdict(list)
    for q in qual:
        if q["rep_id"] is not None:
            by_rep[q["rep_id"]].append(q)
    expected = Counter()
    for r in collapsed:
        for q in by_rep.get(r["rep_id"], []):
            expected[(r["unit_id"], r["cluster_id"], r["rep_id"], q["ty"], q["ly"], q["growth"], q["qualified"])] += 1
    got = Counter((r["unit_id"], r["cluster_id"], r["rep_id"], r["territory_ty"], r["territory_ly"],
                   r["territory_growth"], r["qualified"]) for r in dicts(p.with_qualification))
    assert got == expected


def test_rep_cluster_growth_is_own_ty_minus_ly(stages):
    p, _ = stages
    rows = dicts(RE.rep_cluster_growth(p.with_qualification))
    collapsed = dicts(p.with_qualification)
    # A region with two markets doubles the report's rows, so places are compared.

    def place(r):
        return r["unit"], r["region_id"], r["cluster_id"], r["rep_id"]

    assert {place(r) for r in rows} == {place(r) for r in dicts(p.report)}
    assert len(rows) == len(collapsed)
    for r in rows:
        assert r["rep_growth"] == r["rep_ty"] - r["rep_ly"]
    assert Counter((r["rep_id"], r["rep_ty"], r["rep_ly"]) for r in rows) == \
        Counter((r["rep_id"], r["rep_ty"], r["rep_ly"]) for r in collapsed)


def _max(rows, c):
    vals = [r[c] for r in rows if r[c] is not None]
    return max(vals) if vals else None


def _sum(rows, c):
    vals = [r[c] for r in rows if r[c] is not None]
    return sum(vals) if vals else None


def _minus(a, b):
    return None if a is None or b is None else a - b


def test_rep_cross_sell_summary_equals_python(stages):
    p, report = stages
    per_cluster = defaultdict(list)
    for r in report:
        per_cluster[(r["unit"], r["rep_id"], r["cluster_id"])].append(r)
    per_rep = defaultdict(list)
    for (unit, rep, cid), rows in per_cluster.items():
        per_rep[(unit, rep)].append(
            {"cluster_id": cid, **{c: _max(rows, c) for c in
                                   ("rep_name", "qualified", "own_ty", "own_ly", "shared_ty", "shared_ly")}})

    def grew(items, ty, ly):
        return sum(1 for v in items if v["cluster_id"] is not None and v[ty] is not None and v[ly] is not None
                   and v[ty] > v[ly])

    expected = []
    for (unit, rep), items in per_rep.items():
        row = {"unit": unit, "rep_id": rep, "rep_name": _max(items, "rep_name"),
               "qualified": _max(items, "qualified"),
               "clusters": sum(v["cluster_id"] is not None for v in items),
               "clusters_own_grew": grew(items, "own_ty", "own_ly"),
               "clusters_shared_grew": grew(items, "shared_ty", "shared_ly")}
        for m in ("own", "shared"):
            ty, ly = _sum(items, f"{m}_ty"), _sum(items, f"{m}_ly")
            row.update({f"{m}_ty": ty, f"{m}_ly": ly, f"{m}_growth": _minus(ty, ly)})
        expected.append(row)
    got = jobs.rep_cross_sell_summary(p.inputs.spark, p.inputs.location)
    assert got.columns == list(expected[0])
    assert multiset(dicts(got), got.columns) == multiset(expected, got.columns)
    assert any(r["clusters_own_grew"] for r in expected)


@pytest.mark.parametrize("report_ids, kept", [
    ([], {"R1", "R2", None}),
    (["R1"], {"R2"}),
    (["R1", None], set()),
])
def test_reps_not_sharing_has_not_in_semantics(spark, report_ids, kept):
    from crossgrowth.operators import reps as RP

    # Made-up qualification rows, one with a NULL rep id.
    qual = spark.createDataFrame(
        [(r, "North", f"Name {r}", None, Decimal(2), Decimal(1), Decimal(1), True) for r in ("R1", "R2", None)],
        "rep_id string, region_name string, rep_name string, role string, ty decimal(28,2), "
        "ly decimal(28,2), growth decimal(29,2), qualified boolean")
    report = spark.createDataFrame([(r,) for r in report_ids], "rep_id string")
    rows = RP.reps_not_sharing(spark, qual, report).collect()
    assert {r["rep_id"] for r in rows} == kept and len(rows) == len(kept)
    assert all(r["role"] == "" for r in rows)

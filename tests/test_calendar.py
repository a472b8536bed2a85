"""Calendar operators on hand-worked days and on the sample calendar."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest

from builders import calendars
from crossgrowth.operators import fiscal as FI
from crossgrowth.sources.tables import read_input

# as_of -> week, last week, previous quarter, previous month, trailing 12 and
# 24 month starts, next week one and two years back, month two years back
# and the one before.
CASES = {
    dt.date(2000, 4, 3): (200014, 200013, 200001, 200003, 199905, 199805, 199915, 199815, 199804, 199803),
    dt.date(2000, 1, 3): (200001, 199952, 199904, 199912, 199902, 199802, 199902, 199802, 199801, 199712),
    dt.date(1998, 12, 21): (199852, 199851, 199803, 199811, 199801, 199701, 199752, 199652, 199612, 199611),
    dt.date(1998, 12, 28): (199853, 199852, 199803, 199811, 199801, 199701, 199701, 199701, 199612, 199611),
}

FIELDS = ("week_id", "last_week_id", "prev_quarter_id", "prev_month_id", "trailing12_start",
          "trailing24_start", "ly_next_week_id", "ly2_next_week_id", "back2_month_id", "back2_prev_month_id")


@pytest.mark.parametrize("as_of", sorted(CASES))
def test_fiscal_context_cases(spark, as_of):
    days, _ = calendars(spark)
    rows = FI.fiscal_context(days, as_of).collect()
    assert len(rows) == 1
    assert tuple(rows[0][f] for f in FIELDS) == CASES[as_of]


def test_context_empty_without_partner(spark):
    days, _ = calendars(spark, drop=(dt.date(1998, 4, 3),))
    assert FI.fiscal_context(days, dt.date(2000, 4, 3)).count() == 0


def test_sample_calendar_examples(spark, data_dir):
    days = read_input(spark, "fiscal_day", os.path.join(data_dir, "sf0.001"))
    row = FI.fiscal_context(days, dt.date(2024, 4, 1)).first()
    assert (row["week_id"], row["last_week_id"], row["prev_quarter_id"], row["prev_month_id"]) == \
        (202414, 202413, 202401, 202403)
    assert (row["trailing12_start"], row["trailing24_start"], row["back2_month_id"],
            row["back2_prev_month_id"]) == (202305, 202205, 202203, 202202)
    weeks = {r["day"]: (r["ly_next_week_id"], r["ly2_next_week_id"])
             for r in FI.comparable_weeks(days).filter("day in ('2024-04-01','2026-12-21','2026-12-28')").collect()}
    assert weeks == {dt.date(2024, 4, 1): (202315, 202215), dt.date(2026, 12, 21): (202552, 202452),
                     dt.date(2026, 12, 28): (202501, 202501)}


def _months_back(month_id: int, n: int) -> int:
    for _ in range(n):
        month_id -= 1 if month_id % 100 > 1 else 89
    return month_id


def test_every_sample_day_against_its_partners(spark, data_dir):
    days = read_input(spark, "fiscal_day", os.path.join(data_dir, "sf0.001"))
    by_day = {r["day"]: r for r in days.collect()}
    offsets, bounds, comparable = set(), set(), set()
    for day, d in by_day.items():
        before, after = by_day.get(day - dt.timedelta(7)), by_day.get(day + dt.timedelta(7))
        leap = (day.month, day.day) == (2, 29)
        back = by_day.get(day.replace(year=day.year - 2, day=28 if leap else day.day))
        if not (before and after and back):
            continue
        offsets.add((day, before["week_id"], before["week"], before["week_of_month"], after["week"],
                     after["fiscal_year"], back["day"], back["month_id"]))
        bounds.add((day, _months_back(d["month_id"], 11), _months_back(d["month_id"], 23), back["month_id"],
                    _months_back(back["month_id"], 1)))
        week = min(after["week"], 52)
        comparable.add((day, week, (d["fiscal_year"] - 1) * 100 + week, (after["fiscal_year"] - 2) * 100 + week))
    assert len(offsets) > 2000
    for job, expected in ((FI.calendar_offsets, offsets), (FI.rolling_period_bounds, bounds),
                          (FI.comparable_weeks, comparable)):
        rows = [tuple(r) for r in job(days).collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_window_resolution(spark):
    days, weeks = calendars(spark)
    w = FI.resolve_window(days, weeks, dt.date(2000, 4, 3), 9, 13)
    assert w.this_year == 2000
    assert w.ty_week_ids == tuple(range(200009, 200014))
    assert w.ly_week_ids == tuple(range(199909, 199914))
    assert FI.resolve_window(days, weeks, dt.date(2000, 4, 3), 13, 9).week_ids == ()
    assert FI.resolve_window(days, weeks, dt.date(1980, 1, 1)).this_year is None


def test_window_filter_reaches_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    days = read_input(spark, "fiscal_day", folder)
    weeks = read_input(spark, "fiscal_week", folder)
    w = FI.resolve_window(days, weeks, dt.date(2024, 4, 1))
    sales = read_input(spark, "cluster_week_sale", folder)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        FI.yoy_week_window(sales, w).explain()
    plan = out.getvalue()
    assert "PushedFilters: [In(week_id" in plan or "PushedFilters: [IsNotNull(week_id), In(week_id" in plan

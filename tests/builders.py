"""Small hand-made inputs for the report tests.

The calendar follows the 4-4-5 rule on ISO weeks.  The sales rows are made up
for the tests; they reproduce a worked example whose report was derived by
hand.
"""

from __future__ import annotations

from crossgrowth import config as C

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from crossgrowth.sources.schemas import SCHEMAS
from crossgrowth.sources.tables import Inputs


def calendar_rows(first: dt.date, last: dt.date) -> list[tuple]:
    rows = []
    d = first
    while d <= last:
        year, week, weekday = d.isocalendar()
        quarter = min((week - 1) // 13 + 1, 4)
        wq = week - 13 * (quarter - 1)
        mq = min((wq - 1) // 4 + 1, 3)
        month = 3 * (quarter - 1) + mq
        rows.append((d, year, year * 100 + quarter, quarter, year * 100 + month, month,
                     year * 100 + week, week, wq - 4 * (mq - 1), 7 * (week - 1) + weekday, weekday))
        d += dt.timedelta(days=1)
    return rows


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def calendars(spark: SparkSession, first=dt.date(1995, 12, 25), last=dt.date(2002, 1, 6), drop=()):
    days = [r for r in calendar_rows(first, last) if r[0] not in drop]
    weeks = sorted({(r[6], r[1], r[7]) for r in days})
    return frame(spark, "fiscal_day", days), frame(spark, "fiscal_week", weeks)


UNIT_NAMES = {1: "General", 2: "Fresh", 3: "Butcher"}
LOADED = dt.datetime(2000, 4, 2, 12, 0, 0)


def sale(unit_id, account, key, cid, acct_type, customer, week_id, cases, pieces, manager="Lead W",
         rep_name=None, region=1):
    return (UNIT_NAMES.get(unit_id), unit_id, region, account, cid, key, acct_type, customer, rep_name,
            manager, week_id, Decimal(cases), Decimal(pieces), LOADED)


EXAMPLE_SALES = [
    sale(2, "ACC1", 1, "CL1", "TRS", "Zinc Cafe", 200009, 10, 100),
    sale(2, "ACC1", 1, "CL1", "TRS", "Zinc Cafe", 199909, 4, 40),
    sale(2, "ACC2", 1, "CL1", "BID", "Acorn Deli", 200013, 5, 50),
    sale(3, "ACC3", 1, "CL1", "LCC", "Zinc Grill", 200010, 2, 30),
    sale(1, "ACC4", 1, "CL1", "TRS", "Zinc Cafe", 200010, 7, 70),
    sale(1, "ACC4", 1, "CL1", "TRS", "Zinc Cafe", 199910, 9, 90),
    sale(2, "ACC5", 1, "CL1", "NAT", "Chain", 200011, 100, 1000),
    sale(2, "ACC1", 1, "CL1", "TRS", "Zinc Cafe", 200014, 999, 999),
    sale(2, "ACC6", None, None, "TRS", "Loose", 200009, 50, 500),
]


def rep_row(unit_name, account, week_id, rep_id, rep_name, ship_to, qty, lookup_job="JOB1", job="JOB1"):
    return (unit_name, account, week_id, week_id // 100, "North", 10, rep_id, rep_name, "Lead X", job,
            lookup_job, "SC", "TRS", account, ship_to, "S", Decimal(qty), LOADED)


EXAMPLE_REP_SALES = [
    rep_row("Fresh", "ACC1", 200009, "REP1", "Rep One", "ACC1 - Zinc Cafe", 12),
    rep_row("Fresh", "ACC1", 199909, "REP1", "Rep One", "ACC1 - Zinc Cafe", 8),
    rep_row("Butcher", "ACC9", 200010, "REP2", "Rep Two", "ACC9 - Oak Inn", 3),
    rep_row("Butcher", "ACC9", 199910, "REP2", "Rep Two", "ACC9 - Oak Inn", 3),
    rep_row("Fresh", "ACC8", 200012, "REP3", "Rep Three", "ACC8 - Elm Bar", 6),
]

EXAMPLE_DIMS = {
    "account_rep": [("ACC2", "REP1", "Rep One"), ("ACC6", "REP1", "Rep One")],
    "territory_map": [("ACC3", "REP2", "North Territory")],
    "job_code_class": [("JOB1", "SC")],
    "account_cluster_map": [("ACC1", 1, "CL1")],
    "site_detail": [(10, 1, "North", "East", 2), (11, 1, "North", "East", 3), (12, 1, "Other", "West", 1)],
    "employee_version": [("REP1", "501", "Rep One", "Y"), ("REP1", "401", "Rep One", "N"),
                         ("REP2", "502", "Rep Two", "Y")],
}


def example_inputs(spark: SparkSession, sales=None, rep_sales=None, dims=None, drop_days=()) -> Inputs:
    days, weeks = calendars(spark, drop=drop_days)
    frames = {"fiscal_day": days, "fiscal_week": weeks,
              "cluster_week_sale": frame(spark, "cluster_week_sale", EXAMPLE_SALES if sales is None else sales),
              "rep_dashboard": frame(spark, "rep_dashboard", EXAMPLE_REP_SALES if rep_sales is None else rep_sales)}
    for name, rows in {**EXAMPLE_DIMS, **(dims or {})}.items():
        frames[name] = frame(spark, name, rows)
    return Inputs(spark, "unused", overrides=frames)


def ordered_distinct_list(value, order_key):
    """Aggregate: distinct values by their smallest order key, joined; stated over whole groups."""
    from pyspark.sql import functions as F

    value = F.col(value) if isinstance(value, str) else value
    entries = F.sort_array(F.collect_set(F.when(value.isNotNull(), F.struct(
        F.col(order_key).isNull().alias("k_null"), F.col(order_key).alias("k"), value.alias("v")))))
    values = F.array_distinct(F.transform(entries, lambda e: e["v"]))
    return F.when(F.size(values) > 0, F.array_join(values, C.LIST_SEPARATOR))

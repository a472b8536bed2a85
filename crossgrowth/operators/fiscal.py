"""Fiscal calendar operators and the year-over-year comparison window.

The calendar is a 4-4-5 calendar on ISO weeks whose period ids are
``fiscal_year * 100 + period number``.  The report compares the same fiscal
weeks of "this year" (TY, the as-of day's fiscal year) and "last year" (LY).

The comparison window is resolved once, from the small calendar tables, into a
literal list of week ids.  Fact scans then carry ``week_id IN (...)`` as a
plain predicate, which Spark pushes into the Parquet reader (row-group
skipping, and directory pruning when the facts are partitioned by week).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TY, LY = "TY", "LY"


def _with_partners(anchor: DataFrame, days: DataFrame) -> DataFrame:
    """Join each anchor day to the days 7 before, 7 after and 2 years before.

    Days lacking any partner are dropped, as the report does.  The calendar is
    unique on ``day``, so no row is multiplied.
    """
    d, lw, nw, b2 = anchor.alias("d"), days.alias("lw"), days.alias("nw"), days.alias("b2")
    return (d.join(lw, F.date_sub(F.col("d.day"), 7) == F.col("lw.day"))
             .join(nw, F.date_add(F.col("d.day"), 7) == F.col("nw.day"))
             .join(b2, F.add_months(F.col("d.day"), -24) == F.col("b2.day")))


def _month_back(year: Column, month: Column, n: int) -> Column:
    """Month id ``n`` fiscal months before (year, month)."""
    i = year * 12 + month - 1 - n
    return (F.floor(i / 12) * 100 + F.pmod(i, F.lit(12)) + 1).cast("int")


def calendar_offsets(days: DataFrame) -> DataFrame:
    """Each day with its partners' periods: last week, next week, two years back."""
    return _with_partners(days, days).select(
        F.col("d.day").alias("day"),
        F.col("lw.week_id").alias("last_week_id"),
        F.col("lw.week").alias("last_week"),
        F.col("lw.week_of_month").alias("last_week_of_month"),
        F.col("nw.week").alias("next_week"),
        F.col("nw.fiscal_year").alias("next_week_year"),
        F.col("b2.day").alias("back2_day"),
        F.col("b2.month_id").alias("back2_month_id"),
    )


def _position_cols(prefix: str = "") -> list[Column]:
    p = prefix
    return [
        (F.col(f"{p}week") * 10 + F.col(f"{p}weekday")).alias("position_key"),
        (F.col(f"{p}weekday").cast("decimal(18,0)") - F.lit(1).cast("decimal(18,0)"))
        .cast("decimal(18,0)").alias("elapsed_days"),
    ]


def fiscal_position(days: DataFrame) -> DataFrame:
    """Every calendar day with a week-and-weekday key and elapsed days of its week."""
    return days.select("*", *_position_cols())


def _previous_cols(prefix: str = "") -> list[Column]:
    p = prefix
    year, quarter, month = F.col(f"{p}fiscal_year"), F.col(f"{p}quarter"), F.col(f"{p}month")
    return [
        F.when(quarter == 1, F.lit(4)).otherwise(quarter - 1).alias("prev_quarter"),
        F.when(quarter == 1, (year - 1) * 100 + 4).otherwise(year * 100 + quarter - 1).alias("prev_quarter_id"),
        F.when(month == 1, F.lit(12)).otherwise(month - 1).alias("prev_month"),
        F.when(month == 1, (year - 1) * 100 + 12).otherwise(year * 100 + month - 1).alias("prev_month_id"),
    ]


def previous_periods(days: DataFrame) -> DataFrame:
    """Each day's previous fiscal quarter and month, wrapping into the prior year."""
    return days.select("day", *_previous_cols())


def _rolling_cols() -> list[Column]:
    year, month = F.col("d.fiscal_year"), F.col("d.month")
    return [
        _month_back(year, month, 11).alias("trailing12_start"),
        _month_back(year, month, 23).alias("trailing24_start"),
        F.col("b2.month_id").alias("back2_month_id"),
        F.when(F.col("b2.month") == 1, (F.col("b2.fiscal_year") - 1) * 100 + 12)
        .otherwise(F.col("b2.month_id") - 1).alias("back2_prev_month_id"),
    ]


def rolling_period_bounds(days: DataFrame) -> DataFrame:
    """Trailing 12 and 24 month starts, and the fiscal month two years back."""
    return _with_partners(days, days).select(F.col("d.day").alias("day"), *_rolling_cols())


def _comparable_cols() -> list[Column]:
    capped = F.least(F.col("nw.week"), F.lit(52))
    return [
        capped.alias("next_week_capped"),
        ((F.col("d.fiscal_year") - 1) * 100 + capped).alias("ly_next_week_id"),
        ((F.col("nw.fiscal_year") - 2) * 100 + capped).alias("ly2_next_week_id"),
    ]


def comparable_weeks(days: DataFrame) -> DataFrame:
    """Next week's number (capped at 52) placed one and two years back.

    The one-year-back id pairs this day's year with next week's number, so in
    a year's last week it equals the two-years-back id; the report does so.
    """
    return _with_partners(days, days).select(F.col("d.day").alias("day"), *_comparable_cols())


def fiscal_context(days: DataFrame, as_of: dt.date) -> DataFrame:
    """The one-row fiscal context of ``as_of``; no row if it lacks a partner day."""
    anchor = days.filter(F.col("day") == F.lit(as_of))
    joined = _with_partners(anchor, days)
    return joined.select(
        F.col("d.day").alias("as_of"),
        F.col("d.fiscal_year").alias("fiscal_year"),
        (F.col("d.fiscal_year") - 1).alias("prior_fiscal_year"),
        *[F.col(f"d.{c}").alias(c) for c in (
            "quarter_id", "quarter", "month_id", "month", "week_id", "week",
            "week_of_month", "day_of_year", "weekday")],
        *_position_cols("d."),
        F.col("lw.week_id").alias("last_week_id"),
        F.col("lw.week").alias("last_week"),
        F.col("lw.week_of_month").alias("last_week_of_month"),
        *_previous_cols("d."),
        *_rolling_cols(),
        *_comparable_cols(),
    )


@dataclass(frozen=True)
class ComparisonWindow:
    """The resolved comparison weeks of one as-of day.

    ``this_year`` is None when the as-of day is not in the calendar or lacks a
    partner day; the window is then empty, as the report is.
    """

    as_of: dt.date
    this_year: int | None
    as_of_week: int | None
    start_week: int
    end_week: int | None
    ty_week_ids: tuple[int, ...]
    ly_week_ids: tuple[int, ...]

    @property
    def last_year(self) -> int | None:
        return None if self.this_year is None else self.this_year - 1

    @property
    def week_ids(self) -> tuple[int, ...]:
        return self.ty_week_ids + self.ly_week_ids

    def contains(self, week_id: Column) -> Column:
        """Predicate: the week id is a window week (pushed into Parquet scans)."""
        if not self.week_ids:
            return F.lit(False)
        return week_id.isin(list(self.week_ids))

    def period(self, week_id: Column) -> Column:
        """'TY' or 'LY' of a window week id."""
        if not self.ty_week_ids:
            return F.lit(LY)
        return F.when(week_id.isin(list(self.ty_week_ids)), F.lit(TY)).otherwise(F.lit(LY))

    def fiscal_year(self, week_id: Column) -> Column:
        """Calendar fiscal year of a window week id."""
        if self.this_year is None:
            return F.lit(None).cast("int")
        return (F.when(week_id.isin(list(self.ty_week_ids or (-1,))), F.lit(self.this_year))
                .otherwise(F.lit(self.this_year - 1)))

    def years(self) -> list[int]:
        return [] if self.this_year is None else [self.this_year, self.this_year - 1]


def resolve_window(days: DataFrame, weeks: DataFrame, as_of: dt.date,
                   start: int = 9, end: int = 13) -> ComparisonWindow:
    """Resolve the comparison weeks of ``as_of`` from the calendar tables.

    ``start`` 0 means week 1 and ``end`` 0 means the as-of day's week; a start
    after the end selects no week.  Only a bounded parameter reaches the
    driver: the as-of day and its three partner days, and the weeks of the
    fiscal years around the as-of day's calendar year, read together in one
    job; a fiscal year outside that range is read with a second query.
    """
    partners = [as_of, as_of - dt.timedelta(days=7), as_of + dt.timedelta(days=7), _years_back(as_of, 2)]
    near = list(range(as_of.year - 2, as_of.year + 2))
    day_rows = (days.filter(F.col("day").isin(partners))
                .select(F.lit("day").alias("kind"), "day", "fiscal_year", "week",
                        F.lit(None).cast("int").alias("week_id")))
    week_rows = (weeks.filter(F.col("fiscal_year").isin(near))
                 .select(F.lit("week").alias("kind"), F.lit(None).cast("date").alias("day"),
                         "fiscal_year", "week", "week_id"))
    rows = day_rows.unionByName(week_rows).collect()
    found = {r["day"]: r for r in rows if r["kind"] == "day"}
    if not all(d in found for d in partners):
        return ComparisonWindow(as_of, None, None, start, end, (), ())
    year, week = found[as_of]["fiscal_year"], found[as_of]["week"]
    lo = 1 if start == 0 else start
    hi = week if end == 0 else end
    if year in near and year - 1 in near:
        cal = [r for r in rows if r["kind"] == "week"]
    else:
        cal = weeks.filter(F.col("fiscal_year").isin(year, year - 1)).select("fiscal_year", "week", "week_id").collect()
    picked = [r for r in cal if r["fiscal_year"] in (year, year - 1) and lo <= r["week"] <= hi]
    ty = tuple(sorted(r["week_id"] for r in picked if r["fiscal_year"] == year))
    ly = tuple(sorted(r["week_id"] for r in picked if r["fiscal_year"] == year - 1))
    return ComparisonWindow(as_of, year, week, lo, hi, ty, ly)


def _years_back(day: dt.date, n: int) -> dt.date:
    """The same date ``n`` calendar years earlier; 29 February maps to the 28th."""
    try:
        return day.replace(year=day.year - n)
    except ValueError:
        return day.replace(year=day.year - n, day=28)


def report_week_window(weeks: DataFrame, window: ComparisonWindow) -> DataFrame:
    """The window's fiscal weeks with their period."""
    wk = F.col("week_id")
    return (weeks.filter(window.contains(wk))
            .select("week_id", "fiscal_year", "week", window.period(wk).alias("period")))


def yoy_week_window(fact: DataFrame, window: ComparisonWindow, with_year: bool = True) -> DataFrame:
    """Fact rows of the window weeks, tagged with their fiscal year and period."""
    wk = F.col("week_id")
    out = fact.filter(window.contains(wk))
    if with_year:
        out = out.withColumn("fiscal_year", window.fiscal_year(wk))
    return out.withColumn("period", window.period(wk))


def yoy_week_window_by_key(fact: DataFrame, window: ComparisonWindow) -> DataFrame:
    """Rows whose own week number and fiscal year fall in the window.

    The week is ``week_id % 100`` and the year is the row's ``fiscal_year``,
    even where it disagrees with the week id.  The year test is pushed into
    the scan; the modulo test is not pushable and runs after it.
    """
    if window.this_year is None:
        return fact.filter(F.lit(False))
    return fact.filter(F.col("fiscal_year").isin(window.years())
                       & (F.col("week_id") % 100).between(window.start_week, window.end_week))


# DuckDB statements, over tables registered under their input names.  {as_of},
# {start} and {end} are filled per run.
FISCAL_POSITION_SQL = """
SELECT *, week * 10 + weekday AS position_key, CAST(weekday - 1 AS DECIMAL(18,0)) AS elapsed_days
FROM fiscal_day
"""

PREVIOUS_PERIODS_SQL = """
SELECT day,
       CASE WHEN quarter = 1 THEN 4 ELSE quarter - 1 END AS prev_quarter,
       CASE WHEN quarter = 1 THEN (fiscal_year - 1) * 100 + 4 ELSE fiscal_year * 100 + quarter - 1 END AS prev_quarter_id,
       CASE WHEN month = 1 THEN 12 ELSE month - 1 END AS prev_month,
       CASE WHEN month = 1 THEN (fiscal_year - 1) * 100 + 12 ELSE fiscal_year * 100 + month - 1 END AS prev_month_id
FROM fiscal_day
"""

# Common table expressions of the comparison window, prefixed to the
# statements of every operator that reads window weeks.  An as-of day without
# all three partner days has no window.
WINDOW_CTES_SQL = """
WITH ctx AS (
    SELECT fiscal_year AS y, week AS cur_week FROM fiscal_day
    WHERE day = DATE '{as_of}' AND (
        SELECT count(*) FROM fiscal_day
        WHERE day IN (DATE '{as_of}' - 7, DATE '{as_of}' + 7, CAST(DATE '{as_of}' - INTERVAL 2 YEAR AS DATE))) = 3
), win AS (
    SELECT w.week_id, w.fiscal_year, w.week, CASE WHEN w.fiscal_year = c.y THEN 'TY' ELSE 'LY' END AS period
    FROM fiscal_week w JOIN ctx c ON w.fiscal_year IN (c.y, c.y - 1)
    WHERE w.week BETWEEN (CASE WHEN {start} = 0 THEN 1 ELSE {start} END)
                     AND (CASE WHEN {end} = 0 THEN c.cur_week ELSE {end} END)
)
"""

REPORT_WEEK_WINDOW_SQL = WINDOW_CTES_SQL + "SELECT week_id, fiscal_year, week, period FROM win"

YOY_WEEK_WINDOW_SQL = WINDOW_CTES_SQL + """
SELECT s.*, w.fiscal_year, w.period FROM cluster_week_sale s JOIN win w ON s.week_id = w.week_id
"""

YOY_WEEK_WINDOW_BY_KEY_SQL = WINDOW_CTES_SQL + """
SELECT r.* FROM rep_dashboard r JOIN ctx c ON r.fiscal_year IN (c.y, c.y - 1)
WHERE r.week_id % 100 BETWEEN (CASE WHEN {start} = 0 THEN 1 ELSE {start} END)
                          AND (CASE WHEN {end} = 0 THEN c.cur_week ELSE {end} END)
"""

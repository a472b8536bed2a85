"""Runnable jobs: each reads the inputs at ``location`` and returns one result.

Every job takes ``(spark, location)`` plus keyword parameters with defaults;
``location`` is a folder holding one Parquet table per input.  The default
comparison is fiscal weeks 9 to 13 of 2024 against 2023, as of Monday
1 April 2024, the day after week 13 closed; pass ``config`` (or ``as_of``) to
run another day.  :data:`DEFAULT_CONFIG` holds these defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth.config import ReportConfig, as_date
from crossgrowth.functions.columns import join_lists, list_parts
from crossgrowth.operators import accounts as AC
from crossgrowth.operators import analytics as AN
from crossgrowth.operators import clusters as CL
from crossgrowth.operators import fiscal as FI
from crossgrowth.operators import graph as GR
from crossgrowth.operators import outlook as OU
from crossgrowth.operators import quality as QU
from crossgrowth.operators import reps as RP
from crossgrowth.operators import roster as RO
from crossgrowth.operators import trends as TR
from crossgrowth.plans import report as RE
from crossgrowth.sources.schemas import SCHEMAS
from crossgrowth.sources.tables import Inputs

DEFAULT_AS_OF = dt.date(2024, 4, 1)
DEFAULT_CONFIG = ReportConfig(as_of=DEFAULT_AS_OF)

CLUSTER_SALES_COLUMNS = list(CL.CLUSTER_SALES_COLUMNS)


def _config(config: ReportConfig | None, as_of=None) -> ReportConfig:
    c = config or DEFAULT_CONFIG
    return c.with_(as_of=as_date(as_of)) if as_of is not None else c


def plan(spark: SparkSession, location: str, config: ReportConfig | None = None, as_of=None) -> RE.ReportPlan:
    """The report's stages over the inputs at ``location``."""
    return RE.ReportPlan(Inputs(spark, location), _config(config, as_of))


def _measures28(df: DataFrame) -> DataFrame:
    return df.withColumns({m: F.col(m).cast("decimal(28,2)") for m in CL.MEASURES})


# Calendar ------------------------------------------------------------------

def calendar_offsets(spark: SparkSession, location: str) -> DataFrame:
    """Each calendar day with last week's, next week's and two-years-back periods."""
    return FI.calendar_offsets(Inputs(spark, location).days)


def fiscal_position(spark: SparkSession, location: str) -> DataFrame:
    """Each calendar day with its position key and elapsed days of the week."""
    return FI.fiscal_position(Inputs(spark, location).days)


def previous_periods(spark: SparkSession, location: str) -> DataFrame:
    """Each calendar day's previous fiscal quarter and month."""
    return FI.previous_periods(Inputs(spark, location).days)


def rolling_period_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Each calendar day's trailing 12 and 24 month starts and two-years-back months."""
    return FI.rolling_period_bounds(Inputs(spark, location).days)


def comparable_weeks(spark: SparkSession, location: str) -> DataFrame:
    """Each calendar day's next week placed one and two years back."""
    return FI.comparable_weeks(Inputs(spark, location).days)


def fiscal_context(spark: SparkSession, location: str, config: ReportConfig | None = None, as_of=None) -> DataFrame:
    """The one-row fiscal context of the as-of day."""
    return FI.fiscal_context(Inputs(spark, location).days, _config(config, as_of).resolved_as_of())


def report_week_window(spark: SparkSession, location: str, config: ReportConfig | None = None,
                       as_of=None) -> DataFrame:
    """The comparison weeks of this and last year."""
    p = plan(spark, location, config, as_of)
    return FI.report_week_window(p.inputs.weeks, p.window)


def yoy_week_window(spark: SparkSession, location: str, config: ReportConfig | None = None,
                    as_of=None) -> DataFrame:
    """Cluster sales of the comparison weeks with fiscal year and period."""
    return plan(spark, location, config, as_of).window_sales


def yoy_week_window_by_key(spark: SparkSession, location: str, config: ReportConfig | None = None,
                           as_of=None) -> DataFrame:
    """Dashboard rows in the comparison weeks by their own week number and year."""
    return plan(spark, location, config, as_of).roster_window


# Reps ----------------------------------------------------------------------

def eligible_rep_sales(spark: SparkSession, location: str, config: ReportConfig | None = None,
                       as_of=None) -> DataFrame:
    """Dashboard rows that count towards rep qualification."""
    return plan(spark, location, config, as_of).eligible


def rep_qualification(spark: SparkSession, location: str, config: ReportConfig | None = None,
                      as_of=None) -> DataFrame:
    """Per rep, territory quantity this and last year and whether it grew."""
    q = plan(spark, location, config, as_of).qualification
    return q.withColumns({"ty": F.col("ty").cast("decimal(28,2)"), "ly": F.col("ly").cast("decimal(28,2)"),
                          "growth": F.col("growth").cast("decimal(29,2)")})


def drop_placeholder_reps(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard rows without placeholder reps."""
    return RP.drop_placeholder_reps(Inputs(spark, location).rep_sales)


def attribute_reps(spark: SparkSession, location: str, config: ReportConfig | None = None,
                   as_of=None) -> DataFrame:
    """Window cluster sales credited to reps by ranked sources."""
    p = plan(spark, location, config, as_of)
    out = RP.attribute_reps(p.window_sales, p.eligible, p.inputs.assignment, p.inputs.territory,
                            dedupe=True)
    return out.select(*CLUSTER_SALES_COLUMNS, "rep_id", "period")


def lookup_current_employee(spark: SparkSession, location: str) -> DataFrame:
    """Current employee number of each dashboard rep id."""
    i = Inputs(spark, location)
    return RP.lookup_current_employee(i.rep_sales, i.employee)


# Clusters --------------------------------------------------------------------

def cluster_unit_totals(spark: SparkSession, location: str, config: ReportConfig | None = None,
                        as_of=None) -> DataFrame:
    """Per cluster, each unit's volume this and last year."""
    return _measures28(plan(spark, location, config, as_of).totals)


def spread_cluster_max(spark: SparkSession, location: str, config: ReportConfig | None = None,
                       as_of=None) -> DataFrame:
    """Cluster totals with each measure's largest subtotal under the cluster key."""
    return _measures28(CL.spread_cluster_max(plan(spark, location, config, as_of).totals))


def growth_columns(spark: SparkSession, location: str, config: ReportConfig | None = None,
                   as_of=None) -> DataFrame:
    """Per cluster, each unit's and the total absolute growth."""
    return CL.growth_columns(plan(spark, location, config, as_of).totals)


def own_and_shared_volume(spark: SparkSession, location: str, config: ReportConfig | None = None,
                          as_of=None) -> DataFrame:
    """Per cluster and reported unit, own and other units' volume."""
    return CL.own_and_shared_volume(plan(spark, location, config, as_of).totals)


def totals_excluding_unit(spark: SparkSession, location: str, config: ReportConfig | None = None,
                          as_of=None) -> DataFrame:
    """Per cluster, the volume of all units but each one in turn."""
    out = CL.totals_excluding_unit(plan(spark, location, config, as_of).window_sales)
    return out.withColumns({c: F.col(c).cast("decimal(28,2)") for c in out.columns if c.startswith("excl_")})


def attach_cluster_totals(spark: SparkSession, location: str, config: ReportConfig | None = None,
                          as_of=None) -> DataFrame:
    """Window sales joined to cluster totals by cluster key."""
    p = plan(spark, location, config, as_of)
    sales = p.window_sales.select(*CLUSTER_SALES_COLUMNS)
    return _measures28(CL.attach_cluster_totals(sales, p.totals))


def in_scope_sales(spark: SparkSession, location: str) -> DataFrame:
    """Cluster sales that can earn report rows."""
    return CL.in_scope_sales(Inputs(spark, location).cluster_sales)


def unit_volume(spark: SparkSession, location: str) -> DataFrame:
    """Cluster sales with their volume in the unit's own measure."""
    return CL.unit_volume(Inputs(spark, location).cluster_sales)


def attach_region(spark: SparkSession, location: str) -> DataFrame:
    """Cluster sales with market and region name of their region."""
    i = Inputs(spark, location)
    return RE.attach_region(i.cluster_sales, i.site)


def region_unit_growth(spark: SparkSession, location: str, config: ReportConfig | None = None,
                       as_of=None) -> DataFrame:
    """Per region and unit, cluster sales volume this and last year."""
    out = AN.region_unit_growth(plan(spark, location, config, as_of).window_sales)
    return out.withColumns({"ty": F.col("ty").cast("decimal(28,2)"), "ly": F.col("ly").cast("decimal(28,2)"),
                            "growth": F.col("growth").cast("decimal(29,2)")})


def unit_cross_sell_breadth(spark: SparkSession, location: str, config: ReportConfig | None = None,
                            as_of=None) -> DataFrame:
    """Per region and period, cluster keys buying from one, two or three units."""
    return AN.unit_cross_sell_breadth(plan(spark, location, config, as_of).window_sales)


def approx_cluster_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct buying accounts per cluster key and unit."""
    return AN.approx_cluster_accounts(Inputs(spark, location).cluster_sales)


def rep_growth_quantiles(spark: SparkSession, location: str, config: ReportConfig | None = None,
                         as_of=None) -> DataFrame:
    """Approximate quantiles of rep territory growth per region."""
    return AN.rep_growth_quantiles(plan(spark, location, config, as_of).qualification)


def weekly_rep_qualification_history(spark: SparkSession, location: str) -> DataFrame:
    """Each rep's year-to-date growth as of every week holding a dashboard row."""
    i = Inputs(spark, location)
    return AN.weekly_rep_qualification_history(i.rep_sales, i.days, i.weeks)


def cluster_share_of_wallet(spark: SparkSession, location: str, config: ReportConfig | None = None,
                            as_of=None) -> DataFrame:
    """Per cluster, each unit's share of the volume this and last year, to rank cross-selling targets."""
    return TR.cluster_share_of_wallet(plan(spark, location, config, as_of).window_sales)


def trailing_year_trend(spark: SparkSession, location: str) -> DataFrame:
    """Per month, cluster and unit, the trailing year's volume against the year before, free of season."""
    i = Inputs(spark, location)
    return TR.trailing_year_trend(i.cluster_sales, i.days)


def rep_growth_by_account_change(spark: SparkSession, location: str, config: ReportConfig | None = None,
                                 as_of=None) -> DataFrame:
    """Each rep's growth from accounts kept, won, lost and reassigned, to tell earned growth."""
    return TR.rep_growth_by_account_change(plan(spark, location, config, as_of).eligible)


def rep_qualification_settled(spark: SparkSession, location: str, config: ReportConfig | None = None,
                              as_of=None) -> DataFrame:
    """Since which load each rep's qualification has stood, so that incentives use settled figures."""
    return TR.rep_qualification_settled(plan(spark, location, config, as_of).eligible)


# Roster ----------------------------------------------------------------------

def clean_customer_names(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard rows with the ship-to name stripped of its code prefix."""
    return RO.clean_customer_names(Inputs(spark, location).rep_sales)


def recode_units(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard rows with unit id and report label."""
    return RO.recode_units(Inputs(spark, location).rep_sales)


def enrich_rep_sales(spark: SparkSession, location: str, config: ReportConfig | None = None,
                     as_of=None) -> DataFrame:
    """Dashboard rows of the reported units joined to roles, clusters and sites."""
    return plan(spark, location, config, as_of).enriched


def roster_detail(spark: SparkSession, location: str, config: ReportConfig | None = None,
                  as_of=None) -> DataFrame:
    """Dashboard quantity per unit, region, account, cluster, rep, year and source."""
    return plan(spark, location, config, as_of).roster_detail


def roster_rollup(spark: SparkSession, location: str, config: ReportConfig | None = None,
                  as_of=None) -> DataFrame:
    """Per unit, cluster and rep, the roster's fields and ordered lists."""
    return plan(spark, location, config, as_of).roster


def ordered_distinct_lists(spark: SparkSession, location: str) -> DataFrame:
    """Per cluster key, ordered distinct lists of its accounts, types and customers."""
    sales = Inputs(spark, location).cluster_sales
    lists = {"account_ids": "account_id", "account_types": "account_type", "customer_names": "customer_name"}
    parts = list_parts(sales.filter(F.col("cluster_key").isNotNull()), ["cluster_key"], lists)
    return join_lists(parts, ["cluster_key"], lists)


# The report ------------------------------------------------------------------

def rep_cluster_rollup(spark: SparkSession, location: str, config: ReportConfig | None = None,
                       as_of=None) -> DataFrame:
    """Per unit, cluster and attributed rep: lists, rep volume and cluster totals."""
    return plan(spark, location, config, as_of).rollup


def reconcile_sources(spark: SparkSession, location: str, config: ReportConfig | None = None,
                      as_of=None) -> DataFrame:
    """The rollup merged with the roster, the roster winning descriptive fields."""
    return plan(spark, location, config, as_of).reconciled("left")


def reconcile_sources_outer(spark: SparkSession, location: str, config: ReportConfig | None = None,
                            as_of=None, how: str = "full") -> DataFrame:
    """The rollup merged with the roster as a full (or right) join."""
    return plan(spark, location, config, as_of).reconciled(how)


def collapse_report_grain(spark: SparkSession, location: str, config: ReportConfig | None = None,
                          as_of=None) -> DataFrame:
    """Reconciled rows collapsed to the report's grain."""
    return plan(spark, location, config, as_of).collapsed


def attach_qualification(spark: SparkSession, location: str, config: ReportConfig | None = None,
                         as_of=None) -> DataFrame:
    """Report-grain rows with their rep's territory growth and qualification."""
    return plan(spark, location, config, as_of).with_qualification


def shared_growth_report(spark: SparkSession, location: str, config: ReportConfig | None = None,
                         as_of=None) -> DataFrame:
    """The 32-column shared growth report."""
    return plan(spark, location, config, as_of).report


def reps_not_sharing(spark: SparkSession, location: str, config: ReportConfig | None = None,
                     as_of=None) -> DataFrame:
    """Qualification reps without a report row."""
    return plan(spark, location, config, as_of).reps_not_sharing()


def filter_report(spark: SparkSession, location: str, config: ReportConfig | None = None, as_of=None,
                  qualified_only: bool = True, clusters=None, units=None, rep_ids=None,
                  rep_names=None) -> DataFrame:
    """The report drilled down; by default to qualified reps."""
    return RE.filter_report(plan(spark, location, config, as_of).report, qualified_only, clusters,
                            units, rep_ids, rep_names)


def duplicate_grain_audit(spark: SparkSession, location: str, config: ReportConfig | None = None,
                          as_of=None) -> DataFrame:
    """Rep and cluster pairs on more than one report row."""
    return RE.duplicate_grain_audit(plan(spark, location, config, as_of).report)


def rep_cluster_growth(spark: SparkSession, location: str, config: ReportConfig | None = None,
                       as_of=None) -> DataFrame:
    """Each report rep's own volume and growth within each cluster."""
    return RE.rep_cluster_growth(plan(spark, location, config, as_of).with_qualification)


def rep_cross_sell_summary(spark: SparkSession, location: str, config: ReportConfig | None = None,
                           as_of=None) -> DataFrame:
    """Per unit and rep: clusters served, how many grew, and own and shared volume."""
    return RE.rep_cross_sell_summary(plan(spark, location, config, as_of).report)


def rep_growth_drivers(spark: SparkSession, location: str, config: ReportConfig | None = None, as_of=None) -> DataFrame:
    """The fewest accounts that make up most of each growing rep's growth."""
    return TR.rep_growth_drivers(plan(spark, location, config, as_of).eligible)


# Accounts and outlook ------------------------------------------------------------

def match_unclustered_accounts(spark: SparkSession, location: str) -> DataFrame:
    """The most likely customer clusters of accounts without a cluster key."""
    return AC.match_unclustered_accounts(Inputs(spark, location).cluster_sales)


def rep_account_periods(spark: SparkSession, location: str) -> DataFrame:
    """Periods in which each rep sold to each account, and their overlaps."""
    i = Inputs(spark, location)
    return AC.rep_account_periods(i.rep_sales, i.weeks)


def unusual_sales_weeks(spark: SparkSession, location: str) -> DataFrame:
    """Weeks in which a cluster bought unusually much or little from a unit."""
    return OU.unusual_sales_weeks(Inputs(spark, location).cluster_sales)


def cross_sell_potential(spark: SparkSession, location: str, config: ReportConfig | None = None, as_of=None) -> DataFrame:
    """What each unit could sell to clusters that buy from other units only, over the year to the as-of day."""
    i, day = Inputs(spark, location), _config(config, as_of).resolved_as_of()
    week = i.days.filter(F.col("day") == F.lit(day)).select("week_id").first()
    return OU.cross_sell_potential(i.cluster_sales, i.weeks, week["week_id"] if week else 0)


def rep_year_forecast(spark: SparkSession, location: str, last_week: int | None = None) -> DataFrame:
    """Whether each rep's territory will have grown by the end of the fiscal year."""
    i = Inputs(spark, location)
    return OU.rep_year_forecast(i.rep_sales, i.weeks, last_week)


# Input checks ------------------------------------------------------------------

def dedupe_cluster_sales(spark: SparkSession, location: str) -> DataFrame:
    """Distinct cluster sales rows with their number of copies."""
    return QU.count_copies(Inputs(spark, location).cluster_sales)


def dedupe_rep_sales(spark: SparkSession, location: str) -> DataFrame:
    """Distinct dashboard rows with their number of copies."""
    return QU.count_copies(Inputs(spark, location).rep_sales)


def input_profile(spark: SparkSession, location: str) -> DataFrame:
    """Rows, NULLs and distinct values of every input column."""
    i = Inputs(spark, location)
    tables = {name: i[name] for name in SCHEMAS}
    QU.warn_on_calendar_duplicates(tables)
    return QU.input_profile(tables)


def cluster_key_id_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Cluster keys with more than one cluster id in the sales feed."""
    return QU.cluster_key_id_conflicts(Inputs(spark, location).cluster_sales)


def account_cluster_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Accounts mapped to more than one cluster."""
    return QU.account_cluster_conflicts(Inputs(spark, location).account_cluster)


def employee_current_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Rep ids with no current employee row or several."""
    i = Inputs(spark, location)
    return QU.employee_current_conflicts(i.employee, i.rep_sales)


def territory_multi_rep(spark: SparkSession, location: str) -> DataFrame:
    """Accounts given to more than one rep by assignment or territory."""
    i = Inputs(spark, location)
    return QU.territory_multi_rep(i.assignment, i.territory)


def cluster_key_id_components(spark: SparkSession, location: str) -> DataFrame:
    """Connected groups of cluster keys and ids."""
    i = Inputs(spark, location)
    return GR.cluster_key_id_components(i.cluster_sales, i.account_cluster)


def sql_parameters(config: ReportConfig | None = None) -> dict:
    """Values of the ``{as_of}``, ``{start}`` and ``{end}`` fields of the DuckDB statements."""
    c = _config(config)
    return {"as_of": c.resolved_as_of().isoformat(), "start": c.start_week, "end": c.end_week}


ORDERED_DISTINCT_LISTS_SQL = """
WITH s AS (SELECT * FROM cluster_week_sale WHERE cluster_key IS NOT NULL),
l1 AS (SELECT cluster_key, string_agg(v, ' / ' ORDER BY k NULLS LAST, v) AS account_ids
       FROM (SELECT cluster_key, account_id AS v, min(account_id) AS k FROM s WHERE account_id IS NOT NULL
             GROUP BY ALL) x GROUP BY cluster_key),
l2 AS (SELECT cluster_key, string_agg(v, ' / ' ORDER BY k NULLS LAST, v) AS account_types
       FROM (SELECT cluster_key, account_type AS v, min(account_id) AS k FROM s WHERE account_type IS NOT NULL
             GROUP BY ALL) x GROUP BY cluster_key),
l3 AS (SELECT cluster_key, string_agg(v, ' / ' ORDER BY k NULLS LAST, v) AS customer_names
       FROM (SELECT cluster_key, customer_name AS v, min(account_id) AS k FROM s WHERE customer_name IS NOT NULL
             GROUP BY ALL) x GROUP BY cluster_key),
keys AS (SELECT DISTINCT cluster_key FROM s)
SELECT keys.cluster_key, l1.account_ids, l2.account_types, l3.customer_names
FROM keys LEFT JOIN l1 USING (cluster_key) LEFT JOIN l2 USING (cluster_key) LEFT JOIN l3 USING (cluster_key)
"""

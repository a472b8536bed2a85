"""The shared growth report: per unit, customer cluster and rep, this year against last.

For each reported business unit, customer cluster and sales rep the report
answers: did the rep's whole territory grow, how much did the rep's unit sell
to the cluster, and how much did each unit, and the other units together, sell
to it.  :class:`ReportPlan` builds the report lazily, stage by stage, so each
intermediate result is available on its own.

Plan shape (all stages are DataFrame operations; nothing passes through Python
workers):

* window sales: ``week_id IN (window weeks)`` pushed into the Parquet scan;
* cluster totals: one partial/final aggregation per (cluster key, cluster id);
* rep attribution: three left joins on account (and week);
* rep-cluster rollup: aggregated to (unit, cluster id, key, rep) *before* it
  meets the cluster totals, so the join on the cluster key runs on aggregates
  and the hot national-chain key never reaches a row-level join;
* roster, reconciliation, employee lookup, qualification and region joins run
  on aggregates whose size is bounded by clusters x reps.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrowth import config as C
from crossgrowth.config import ReportConfig
from crossgrowth.functions.columns import (
    col_volume,
    join_lists,
    list_parts,
    unit_label,
)
from crossgrowth.operators import clusters as CL
from crossgrowth.operators import fiscal as FI
from crossgrowth.operators import reps as RP
from crossgrowth.operators import roster as RO
from crossgrowth.sources.tables import Inputs

REPORT_COLUMNS = (
    "unit", "market", "region_id", "region_name", "cluster_id", "account_ids", "account_types",
    "customer_names", "rep_name", "rep_id", "employee_number", "manager", "naming_source",
    "qualified", "territory_ty", "territory_ly", "territory_growth", "own_ty", "own_ly",
    "own_growth", "unit2_ty", "unit2_ly", "unit2_growth", "unit3_ty", "unit3_ly", "unit3_growth",
    "unit1_ty", "unit1_ly", "unit1_growth", "shared_ty", "shared_ly", "shared_growth",
)

ROLLUP_KEYS = ("unit_name", "unit_id", "cluster_id", "cluster_key", "rep_id")
GRAIN_KEYS = ("unit_id", "region_id", "cluster_id", "rep_name", "rep_id", "employee_number",
              "naming_source")


def attach_region(df: DataFrame, site: DataFrame) -> DataFrame:
    """Add market and region name from the reported units' sites of the row's region.

    The distinct (region, name, market) triples of sites whose unit is neither
    NULL nor 1 are left-joined on ``region_id``; a region with two triples
    doubles its rows.  The triples are bounded by the site table, a fixed
    dimension; the planner broadcasts them when its size estimate is under
    the broadcast threshold and shuffles both sides otherwise.
    """
    triples = (site.filter(F.col("unit_id").isNotNull() & (F.col("unit_id") != F.lit(C.TOTALS_ONLY_UNIT)))
               .select(F.col("region_id").alias("_region"), "market", "region_name").distinct())
    return (df.join(triples, F.col("region_id") == F.col("_region"), "left")
            .drop("_region"))


def rep_cluster_rollup(attributed: DataFrame, totals: DataFrame, sep: str = C.LIST_SEPARATOR, by=()) -> DataFrame:
    """Per unit, cluster and attributed rep: descriptive maxima, lists, volumes, totals.

    ``attributed`` holds the in-scope window sales with their rep (see
    :func:`crossgrowth.operators.reps.attribute_reps`), ``period``, ``volume``
    and ``counted``, the flag by which a sale counts once for each of its reps.
    Each sale is matched to every cluster-totals row of its key, a sale without
    a cluster id taking the totals' id; the cluster measures are each measure's
    largest subtotal under the key.

    Columns ``by``, which both inputs have, are further keys.

    The matching is done on aggregates: only groups of sales without a cluster
    id meet all totals ids of their key.  Their descriptive fields count for
    each of these ids, their volume for the smallest, so a sale counts once.
    """
    lists = {"account_ids": "account_id", "account_types": "account_type",
             "customer_names": F.upper("customer_name")}
    maxima = ("region_id", "rep_name", "manager")
    volume = F.when(F.col("counted"), F.col("volume"))
    sums = {f"rep_{p.lower()}": F.when(F.col("period") == p, volume).otherwise(F.lit(0)) for p in (FI.TY, FI.LY)}
    parts = list_parts(attributed.filter(F.col("rep_id").isNotNull() & F.col("cluster_key").isNotNull()),
                       (*by, *ROLLUP_KEYS), lists, maxima=maxima, sums=sums)
    known = totals.filter(F.col("cluster_key").isNotNull()).select(*by, "cluster_key", "cluster_id")
    first = known.groupBy(*by, "cluster_key").agg(F.min("cluster_id").alias("_first"))
    key = F.concat(F.lit("k"), *[part for c in by for part in (F.col(c), F.lit(" "))], "cluster_key")
    ids = (known.join(first, [*by, "cluster_key"])
           .select(key.alias("_key"), F.col("cluster_id").alias("_tid"),
                   F.col("cluster_id").eqNullSafe(F.col("_first")).alias("_is_first")))
    # Groups with an id get a link of their own that no totals row has, which
    # spreads them over the tasks of the join.
    link = F.when(F.col("cluster_id").isNull(), key).otherwise(
        F.concat(F.lit("i"), "cluster_key", F.lit(" "), "cluster_id"))
    filled = (parts.join(ids, link == F.col("_key"), "left")
              .withColumns({c: F.when(F.coalesce("_is_first", F.lit(True)), F.col(c)).otherwise(
                  F.when(F.col(c).isNotNull(), F.lit(0))) for c in sums})
              .withColumn("cluster_id", F.coalesce("cluster_id", "_tid")))
    matched = {c: f"_totals_{c}" for c in (*by, "cluster_key")}
    measures = CL.key_maxima(totals, by).withColumnsRenamed(matched)
    return (join_lists(filled, (*by, *ROLLUP_KEYS), lists, maxima, sums, sep)
            .join(measures, [F.col(c) == F.col(t) for c, t in matched.items()]).drop(*matched.values()))


def reconcile_sources(rollup: DataFrame, roster: DataFrame, how: str = "left", by=()) -> DataFrame:
    """Merge the sales rollup with the dashboard roster per cluster key, unit and rep.

    The roster wins each descriptive field; volumes and totals come from the
    rollup only.  ``naming_source`` is 'TTS' when the rollup has a rep name,
    else 'SC Dash.'.  ``how`` is 'left' for the report, or 'full'/'right' to
    keep roster-only clusters and reps.  Columns ``by`` are further keys.
    """
    rt = rollup.alias("rt")
    sc = roster.alias("sc")
    cond = ((F.col("rt.cluster_key") == F.col("sc.cluster_key"))
            & (F.col("rt.unit_id") == F.col("sc.unit_id"))
            & (F.col("rt.rep_id") == F.col("sc.rep_id")))
    for c in by:
        cond = cond & (F.col(f"rt.{c}") == F.col(f"sc.{c}"))
    j = rt.join(sc, cond, how)

    def pick(c: str) -> Column:
        return F.coalesce(F.col(f"sc.{c}"), F.col(f"rt.{c}"))

    return j.select(
        *[pick(c).alias(c) for c in by],
        pick("unit_id").alias("unit_id"),
        pick("region_id").alias("region_id"),
        pick("cluster_id").alias("cluster_id"),
        pick("cluster_key").alias("cluster_key"),
        pick("rep_name").alias("name_before_lookup"),
        F.upper(pick("rep_id")).alias("rep_id"),
        F.col("rt.rep_id").alias("rollup_rep_id"),
        F.col("sc.rep_id").alias("roster_rep_id"),
        F.when(F.col("rt.rep_name").isNotNull(), F.lit(C.SALES_SOURCE_TAG))
        .otherwise(F.lit(C.DASHBOARD_SOURCE_TAG)).alias("naming_source"),
        F.upper(pick("manager")).alias("manager"),
        pick("account_ids").alias("account_ids"),
        pick("account_types").alias("account_types"),
        pick("customer_names").alias("customer_names"),
        F.col("rt.rep_ty").alias("rep_ty"),
        F.col("rt.rep_ly").alias("rep_ly"),
        *[F.col(f"rt.{m}").alias(m) for m in CL.MEASURES],
    )


def add_employee_numbers(reconciled: DataFrame, employee: DataFrame) -> DataFrame:
    """Add the current employee number by the roster's rep id, else the rollup's.

    A matched roster row shares the rollup's rep id (it is a join key), so one
    lookup by the rollup's id gives the same numbers.  The roster-only rows of
    an outer reconciliation are looked up by the roster's id.
    """
    emp = RP.current_employees(employee).select(
        F.col("rep_id").alias("_emp_id"), F.col("employee_number"), F.col("employee_name"))
    key = F.coalesce(F.col("rollup_rep_id"), F.col("roster_rep_id"))
    j = reconciled.join(emp, key == F.col("_emp_id"), "left")
    return j.withColumn("rep_name", F.upper(F.coalesce("name_before_lookup", "employee_name"))) \
        .drop("_emp_id", "employee_name")


def collapse_report_grain(rows: DataFrame, keys=GRAIN_KEYS) -> DataFrame:
    """Collapse to unit, region, cluster id, rep, employee number and naming source.

    Each field is an independent maximum, so a row can mix attributes of
    different inputs; missing volumes and totals count as 0.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    return rows.groupBy(*keys).agg(
        F.max("manager").alias("manager"),
        F.max("account_ids").alias("account_ids"),
        F.max("account_types").alias("account_types"),
        F.max("customer_names").alias("customer_names"),
        F.max(F.coalesce(F.col("rep_ty"), zero)).alias("rep_ty"),
        F.max(F.coalesce(F.col("rep_ly"), zero)).alias("rep_ly"),
        *[F.max(F.coalesce(F.col(m), zero)).alias(m) for m in CL.MEASURES],
    )


def finish_report(qualified_rows: DataFrame, site: DataFrame, also=()) -> DataFrame:
    """Label units, add own/shared volume, region, growth; select, ``also`` columns first, and sort."""
    m = {k: F.col(k) for k in CL.MEASURES}
    own_shared = CL.own_shared_columns(F.col("unit_id"), m["unit1_ty"], m["unit1_ly"], m["unit2_ty"],
                                       m["unit2_ly"], m["unit3_ty"], m["unit3_ly"])
    df = qualified_rows.withColumns(own_shared).withColumn("unit", unit_label("unit_id"))
    df = attach_region(df, site)
    growth = {
        "own_growth": F.col("own_ty") - F.col("own_ly"),
        "unit2_growth": F.col("unit2_ty") - F.col("unit2_ly"),
        "unit3_growth": F.col("unit3_ty") - F.col("unit3_ly"),
        "unit1_growth": F.col("unit1_ty") - F.col("unit1_ly"),
        "shared_growth": F.col("shared_ty") - F.col("shared_ly"),
    }
    df = df.withColumns(growth)
    return (df.select(*also, *REPORT_COLUMNS)
            .orderBy(F.asc_nulls_last("unit"), F.asc_nulls_last("region_id"),
                     F.asc_nulls_last("region_name"), F.asc_nulls_last("cluster_id")))


def filter_report(report: DataFrame, qualified_only: bool = False, clusters=None, units=None,
                  rep_ids=None, rep_names=None) -> DataFrame:
    """Drill the report down to qualified reps, clusters, units, rep ids or names.

    Rep names compare case-insensitively.
    """
    cond = F.lit(True)
    if qualified_only:
        cond = cond & F.col("qualified")
    if clusters is not None:
        cond = cond & F.col("cluster_id").isin(list(clusters))
    if units is not None:
        cond = cond & F.col("unit").isin(list(units))
    if rep_ids is not None:
        cond = cond & F.col("rep_id").isin(list(rep_ids))
    if rep_names is not None:
        cond = cond & F.upper(F.col("rep_name")).isin([n.upper() for n in rep_names])
    return report.filter(cond)


def duplicate_grain_audit(report: DataFrame) -> DataFrame:
    """Rep and cluster pairs on more than one report row, most frequent first."""
    return (report.groupBy("rep_id", "cluster_id").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .orderBy(F.desc("rows"), F.asc_nulls_last("rep_id"), F.asc_nulls_last("cluster_id")))


def rep_cluster_growth(collapsed: DataFrame) -> DataFrame:
    """The rep's own volume this year, last year and its growth within each cluster."""
    return collapsed.select(
        unit_label("unit_id").alias("unit"), "region_id", "cluster_id", "rep_id", "rep_name",
        "employee_number", "naming_source", F.col("rep_ty"), F.col("rep_ly"),
        (F.col("rep_ty") - F.col("rep_ly")).alias("rep_growth"))


def rep_cross_sell_summary(report: DataFrame) -> DataFrame:
    """Per reported unit and rep: clusters served, how many grew, own and shared volume.

    Report rows are first reduced to one per (unit, rep, cluster id), each
    measure taking its maximum as the report's grain collapse does, so a
    cluster shown on two rows of a rep (two regions or employee numbers)
    counts once.  ``clusters`` counts non-NULL cluster ids; a cluster grew
    when this year's volume is above last year's.  Both aggregations combine
    on the map side, so a rep holding many rows is reduced before the shuffle.
    """
    measures = ("own_ty", "own_ly", "shared_ty", "shared_ly")
    per_cluster = (report.groupBy("unit", "rep_id", "cluster_id")
                   .agg(F.max("rep_name").alias("rep_name"), F.max("qualified").alias("qualified"),
                        *[F.max(m).alias(m) for m in measures]))

    def grew(ty: str, ly: str) -> Column:
        return F.count(F.when(F.col("cluster_id").isNotNull() & (F.col(ty) > F.col(ly)), F.lit(1)))

    summary = (per_cluster.groupBy("unit", "rep_id")
               .agg(F.max("rep_name").alias("rep_name"), F.max("qualified").alias("qualified"),
                    F.count("cluster_id").alias("clusters"),
                    grew("own_ty", "own_ly").alias("clusters_own_grew"),
                    grew("shared_ty", "shared_ly").alias("clusters_shared_grew"),
                    *[F.sum(m).alias(m) for m in measures]))
    return summary.select(
        "unit", "rep_id", "rep_name", "qualified", "clusters", "clusters_own_grew", "clusters_shared_grew",
        "own_ty", "own_ly", (F.col("own_ty") - F.col("own_ly")).alias("own_growth"),
        "shared_ty", "shared_ly", (F.col("shared_ty") - F.col("shared_ly")).alias("shared_growth"))


class ReportPlan:
    """Lazily built stages of the shared growth report for one configuration."""

    #: Columns of the row-level stages each of whose values has a report of its own.
    by: tuple[str, ...] = ()

    def __init__(self, inputs: Inputs, config: ReportConfig | None = None):
        self.inputs = inputs
        self.config = config or ReportConfig()

    @cached_property
    def window(self) -> FI.ComparisonWindow:
        c = self.config
        return FI.resolve_window(self.inputs.days, self.inputs.weeks, c.resolved_as_of(),
                                 c.start_week, c.end_week)

    @cached_property
    def window_sales(self) -> DataFrame:
        """Cluster sales of the window weeks with ``fiscal_year`` and ``period``."""
        return FI.yoy_week_window(self.inputs.cluster_sales, self.window)

    @cached_property
    def eligible(self) -> DataFrame:
        c = self.config
        return RP.eligible_rep_sales(self.inputs.rep_sales, self.window, c.rep_role,
                                     c.qualifying_unit_initials)

    @cached_property
    def qualification(self) -> DataFrame:
        return RP.rep_qualification(self.eligible, self.by)

    @cached_property
    def totals(self) -> DataFrame:
        return CL.cluster_unit_totals(self.window_sales, self.by)

    @cached_property
    def attributed(self) -> DataFrame:
        """In-scope window sales with a cluster key, credited to reps, with volume."""
        c = self.config
        scoped = CL.in_scope_sales(self.window_sales, C.REPORTED_UNITS, c.local_account_types) \
            .filter(F.col("cluster_key").isNotNull())
        attributed = RP.attribute_reps(scoped, self.eligible, self.inputs.assignment,
                                       self.inputs.territory, dedupe=c.dedupe_rep_lookups, counted="counted")
        return attributed.withColumn("volume", col_volume())

    @cached_property
    def rollup(self) -> DataFrame:
        return rep_cluster_rollup(self.attributed, self.totals, self.config.separator, self.by)

    @cached_property
    def roster_window(self) -> DataFrame:
        return FI.yoy_week_window_by_key(self.inputs.rep_sales, self.window)

    @cached_property
    def enriched(self) -> DataFrame:
        c = self.config
        return RO.enrich_rep_sales(self.roster_window, self.inputs.job_class, self.inputs.account_cluster,
                                   self.inputs.site, c.roster_unit_names, c.local_account_types, c.rep_role)

    @cached_property
    def roster_detail(self) -> DataFrame:
        return RO.roster_detail(self.enriched, self.by)

    @cached_property
    def roster(self) -> DataFrame:
        return RO.roster_rollup(self.roster_detail, self.config.separator, self.by)

    def reconciled(self, how: str = "left") -> DataFrame:
        return reconcile_sources(self.rollup, self.roster, how, self.by)

    def named(self, how: str = "left") -> DataFrame:
        """Reconciled rows without placeholder reps, with employee numbers."""
        rows = RP.drop_placeholder_reps(self.reconciled(how), "name_before_lookup",
                                        self.config.placeholder_rep_names)
        return add_employee_numbers(rows, self.inputs.employee)

    @cached_property
    def collapsed(self) -> DataFrame:
        return collapse_report_grain(self.named(), (*self.by, *GRAIN_KEYS))

    @cached_property
    def with_qualification(self) -> DataFrame:
        return RP.attach_qualification(self.collapsed, self.qualification, self.by)

    @cached_property
    def report(self) -> DataFrame:
        return finish_report(self.with_qualification, self.inputs.site, self.by)

    def reps_not_sharing(self) -> DataFrame:
        return RP.reps_not_sharing(self.inputs.spark, self.qualification, self.with_qualification)


def shared_growth_report(inputs: Inputs, config: ReportConfig | None = None) -> DataFrame:
    """The 32-column shared growth report, sorted by unit, region and cluster."""
    return ReportPlan(inputs, config).report


ATTACH_REGION_SQL = """
WITH t AS (SELECT DISTINCT region_id, region_name, market FROM site_detail WHERE unit_id IS NOT NULL AND unit_id <> 1)
SELECT s.*, t.market, t.region_name FROM cluster_week_sale s LEFT JOIN t ON s.region_id = t.region_id
"""

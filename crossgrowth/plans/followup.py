"""What the shared growth report leaves open: its totals by market, and the sales it does not cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth import config as C
from crossgrowth.config import ReportConfig
from crossgrowth.functions.columns import col_volume, sum_if
from crossgrowth.operators import clusters as CL
from crossgrowth.operators import reps as RP
from crossgrowth.plans import jobs
from crossgrowth.plans.report import ReportPlan

ROW_KEYS = ("unit_id", "cluster_key", "rep_id")


def report_rows(plan: ReportPlan) -> DataFrame:
    """The report's rows by unit, cluster key and rep: ``region_id, qualified, own_ty, own_ly, shared_ty, shared_ly``."""
    zero = F.lit(0).cast("decimal(28,2)")
    rows = plan.named().groupBy(*ROW_KEYS).agg(
        F.max("region_id").alias("region_id"),
        *[F.coalesce(F.max(m), zero).cast("decimal(28,2)").alias(m) for m in CL.MEASURES])
    volumes = CL.own_shared_columns(F.col("unit_id"), *[F.col(m) for m in CL.MEASURES])
    return (rows.withColumns(volumes).join(plan.qualification.select("rep_id", "qualified"), "rep_id")
            .select(*ROW_KEYS, "region_id", "qualified", "own_ty", "own_ly", "shared_ty", "shared_ly"))


def market_summary(plan: ReportPlan) -> DataFrame:
    """Totals of the report by market, region and unit, each cluster and rep counted once.

    The report repeats a cluster's volume for each of its reps, so rows can't
    be added up.  Every row is sent to the groups it belongs to; there, volumes
    are first reduced to one for each cluster, then added.
    """
    dashboard = plan.roster.groupBy(*ROW_KEYS).agg(F.max("region_id").alias("dashboard_region"))
    markets = (plan.inputs.site.filter(F.col("unit_id").isNotNull() & (F.col("unit_id") != C.TOTALS_ONLY_UNIT))
               .select(F.col("region_id").alias("region"), "market").distinct())
    rows = (report_rows(plan).join(dashboard, list(ROW_KEYS), "left")
            .withColumn("region_id", F.coalesce("dashboard_region", "region_id"))
            .join(markets, F.col("region_id") == F.col("region"), "left"))
    none = {"market": F.lit(None).cast("string"), "region_id": F.lit(None).cast("int"), "unit_id": F.lit(None).cast("int")}
    groups = [F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in by else none[c]).alias(c) for c in none])
              for level, kept in (("region", {"market", "region_id"}), ("market", {"market"}), ("all", set()))
              for by in (kept, kept | {"unit_id"})]
    sent = rows.select(F.explode(F.array(*groups)).alias("g"), F.col("unit_id").alias("unit"), "cluster_key", "rep_id",
                       "qualified", "own_ty", "own_ly", (F.col("own_ty") + F.col("shared_ty")).alias("total_ty"),
                       (F.col("own_ly") + F.col("shared_ly")).alias("total_ly"))

    def own(year: str, unit: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("unit") == unit, F.col(f"own_{year}"))), F.lit(0))

    counts = {"clusters": F.lit(0), "reps": F.lit(0), "qualified_reps": F.lit(0)}
    volumes = ("own_ty", "own_ly", "total_ty", "total_ly")
    clusters = sent.groupBy("g", "cluster_key").agg(
        *[(own(y, C.CASE_UNIT) + own(y, C.PIECE_UNIT)).alias(f"own_{y}") for y in ("ty", "ly")],
        *[F.max(f"total_{y}").alias(f"total_{y}") for y in ("ty", "ly")]).withColumns(counts | {"clusters": F.lit(1)})
    reps = (sent.groupBy("g", "rep_id").agg(F.max("qualified").cast("int").alias("q"))
            .withColumns({v: F.lit(0) for v in volumes} | counts | {"reps": F.lit(1), "qualified_reps": F.coalesce("q", F.lit(0))}))
    return (clusters.select("g", *counts, *volumes).unionByName(reps.select("g", *counts, *volumes))
            .groupBy("g").agg(*[F.sum(c).cast("long").alias(c) for c in counts],
                              *[F.sum(v).cast("decimal(38,2)").alias(v) for v in volumes])
            .select("g.*", *counts, *volumes))


def report_exclusions(plan: ReportPlan) -> DataFrame:
    """How much of each account's sales the report covers, and why the rest is missing from it.

    Sales count under the first reason that holds.  All sales of an account in
    a week have the same reps, so they are summed before reps are looked up.
    """
    keys = ["unit_id", "account_id", "account_type", "cluster_key"]
    sums = ("sales", "ty", "ly")
    ty = F.col("period") == "TY"
    sales = (plan.window_sales.filter(F.col("unit_id").isin(list(C.REPORTED_UNITS)))
             .groupBy(*keys, "week_id").agg(F.count("*").alias("sales"), sum_if(ty, col_volume()).alias("ty"),
                                            sum_if(~ty, col_volume()).alias("ly")))
    unnamed = sales.withColumns({c: F.lit(None).cast("string") for c in ("rep_name", "manager", "customer_name")})
    credited = (RP.attribute_reps(unnamed, plan.eligible, plan.inputs.assignment, plan.inputs.territory)
                .select(*sales.columns, "rep_id").distinct())
    territories = plan.qualification.select("rep_id").distinct().withColumn("territory", F.lit(True))
    reported = report_rows(plan).select(*ROW_KEYS).withColumn("reported", F.lit(True))
    found = (credited.join(territories, "rep_id", "left").join(reported, list(ROW_KEYS), "left")
             .groupBy(*keys, "week_id", *sums)
             .agg(F.count("rep_id").alias("reps"), F.max("territory").alias("territory"), F.max("reported").alias("reported")))
    local = F.coalesce(F.col("account_type").isin(list(C.LOCAL_ACCOUNT_TYPES)), F.lit(False))
    reason = (F.when(~local, "account_type").when(F.col("cluster_key").isNull(), "no_cluster")
              .when(F.col("reps") == 0, "no_rep").when(F.col("territory").isNull(), "no_territory")
              .when(F.col("reported").isNull(), "placeholder").otherwise("reported"))
    return (found.groupBy("unit_id", "account_id", reason.alias("reason"))
            .agg(F.sum("sales").alias("sales"),
                 *[F.coalesce(F.sum(y), F.lit(0)).cast("decimal(28,2)").alias(y) for y in ("ty", "ly")]))


def market_summary_job(spark: SparkSession, location: str, config: ReportConfig | None = None, as_of=None) -> DataFrame:
    """The report's totals by market, region and unit."""
    return market_summary(jobs.plan(spark, location, config, as_of))


def report_exclusions_job(spark: SparkSession, location: str, config: ReportConfig | None = None,
                          as_of=None) -> DataFrame:
    """Per account, the sales that the report covers and those it leaves out."""
    return report_exclusions(jobs.plan(spark, location, config, as_of))

"""Keeping the stored shared growth report up to date without running it anew.

The stored table holds the report's rows for every unit, cluster key and rep.  A
load can only change rows of some clusters: those with new sales, those whose
accounts have new dashboard rows, and those of reps whose territory changed.  A
refresh runs the report for these clusters alone and writes their rows as a new
version, together with the list of clusters it covers.  Readers take each
cluster's rows from the newest committed version that covers it, so all other
rows stay as they are, and a refresh that stops half-way leaves no trace.

Changes of the account, territory, site and employee tables are not loads; after
one, start a new store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossgrowth.config import ReportConfig
from crossgrowth.operators import fiscal as FI
from crossgrowth.operators import reps as RP
from crossgrowth.plans import jobs
from crossgrowth.plans import report as RE
from crossgrowth.plans.maintenance import _read, default_cutoff
from crossgrowth.session import run_folder
from crossgrowth.sources.tables import Inputs

ROW_KEYS = ("unit_id", "cluster_key", "rep_id")
VALUES = {"qualified": "boolean", "own_ty": "decimal(28,2)", "own_ly": "decimal(28,2)",
          "shared_ty": "decimal(30,2)", "shared_ly": "decimal(30,2)"}
_LOG = "version int, loaded_until long"


def cluster_report(plan: RE.ReportPlan) -> DataFrame:
    """The report's rows, kept apart by cluster key, with ``unit_id`` and ``cluster_key`` first."""
    rows = RE.collapse_report_grain(plan.named(), (*RE.GRAIN_KEYS, "cluster_key"))
    return RE.finish_report(RP.attach_qualification(rows, plan.qualification), plan.inputs.site, ("unit_id", "cluster_key"))


def _until(micros: int) -> Column:
    return F.col("loaded_at") <= F.timestamp_micros(F.lit(micros))


def _with_feeds(inputs: Inputs, change) -> Inputs:
    return Inputs(inputs.spark, inputs.location, inputs._frames | {
        name: change(inputs[name]) for name in ("cluster_week_sale", "rep_dashboard")})


@contextmanager
def comparison_rows(inputs: Inputs, config: ReportConfig) -> Iterator[Inputs]:
    """The inputs with only those rows of both feeds that fall in the comparison weeks.

    A report reads the feeds several times, and a refresh makes two.  The few weeks
    that they compare are therefore kept on the executors' disks until the end.
    """
    window, week = RE.ReportPlan(inputs, config).window, F.col("week_id")
    sales, reps = inputs.cluster_sales, inputs.rep_sales
    # Dashboard rows also count by their own year and week number, which can disagree with the calendar's.
    by_key = FI.yoy_week_window_by_key(reps.filter(~window.contains(week)), window)
    kept = {"cluster_week_sale": sales.filter(window.contains(week)).persist(StorageLevel.DISK_ONLY),
            "rep_dashboard": reps.filter(window.contains(week)).union(by_key).persist(StorageLevel.DISK_ONLY)}
    try:
        for rows in kept.values():
            rows.count()  # keeps them now; scans that run side by side would each read the feed
        yield Inputs(inputs.spark, inputs.location, inputs._frames | kept)
    finally:
        for rows in kept.values():
            rows.unpersist()


def latest_load(inputs: Inputs) -> int | None:
    """The latest load stamp of both feeds, in microseconds."""
    return (inputs.cluster_sales.select("loaded_at").union(inputs.rep_sales.select("loaded_at"))
            .agg(F.unix_micros(F.max("loaded_at"))).first()[0])


def _log(spark: SparkSession, store: str) -> list[tuple[int, int]]:
    """Committed versions, with the load stamp in microseconds up to which each is; one row for each refresh."""
    found = _read(spark, f"{store}/log", _LOG)
    return sorted(tuple(r) for r in found.collect()) if found is not None else []


def _commit(spark: SparkSession, store: str, version: int, until: int) -> None:
    spark.createDataFrame([(version, until)], _LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")


def stored_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored report: ``unit_id``, ``cluster_key`` and the report's columns."""
    versions = [v for v, _ in _log(spark, store)]

    def read(part: str) -> DataFrame:
        columns = spark.read.parquet(f"{store}/{part}/version=0").schema.add("version", T.IntegerType())
        return (spark.read.option("basePath", f"{store}/{part}").schema(columns)
                .parquet(*[f"{store}/{part}/version={v}" for v in versions]))

    newest = read("keys").groupBy("cluster_key").agg(F.max("version").alias("version"))
    return read("rows").join(newest, ["cluster_key", "version"], "left_semi").drop("version")


def start_report_store(inputs: Inputs, config: ReportConfig, store: str, cutoff: dt.datetime) -> None:
    """Run the whole report over the rows loaded up to ``cutoff`` and store it."""
    # As text, the cut-off is read in the session's time zone like the load stamps.
    until = inputs.spark.range(1).select(F.unix_micros(F.lit(str(cutoff)).cast("timestamp"))).first()[0]
    seen = _with_feeds(inputs, lambda feed: feed.filter(_until(until)))
    rows = cluster_report(RE.ReportPlan(seen, config))
    rows.write.mode("overwrite").parquet(f"{store}/rows/version=0")
    keys = inputs.spark.read.parquet(f"{store}/rows/version=0").select("cluster_key").distinct()
    keys.write.mode("overwrite").parquet(f"{store}/keys/version=0")
    _commit(inputs.spark, store, 0, until)


def affected_clusters(plan: RE.ReportPlan, stored: DataFrame, since: int) -> DataFrame:
    """Cluster keys whose report rows the loads after ``since`` can change."""
    new = ~_until(since)
    sales = plan.window_sales.filter(F.col("cluster_key").isNotNull())
    credited = plan.inputs.rep_sales.filter(new & plan.window.contains(F.col("week_id"))).union(
        FI.yoy_week_window_by_key(plan.inputs.rep_sales.filter(new), plan.window).select(plan.inputs.rep_sales.columns))
    accounts = credited.select("account_id").distinct()
    reps = plan.eligible.filter(new).select("rep_id").distinct()
    # A rep who had no territory before has no stored row that would tell the clusters.
    before = plan.eligible.filter(~new).select("rep_id").distinct()
    found = [sales.filter(new), sales.join(accounts, "account_id", "left_semi"),
             plan.inputs.account_cluster.join(accounts, "account_id", "left_semi"), stored.join(reps, "rep_id", "left_semi")]
    newcomers = reps.filter("rep_id IS NOT NULL").join(before, "rep_id", "left_anti")
    if not newcomers.isEmpty():
        found.append(plan.attributed.join(newcomers, "rep_id", "left_semi"))
    return reduce(DataFrame.union, [f.select("cluster_key") for f in found]).filter("cluster_key IS NOT NULL").distinct()


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows by unit, cluster key and rep that differ between two stored reports, with their new and old values."""
    def values(report: DataFrame, prefix: str) -> DataFrame:
        return report.groupBy(*ROW_KEYS).agg(F.lit(True).alias(f"{prefix}in"),
                                             *[F.max(c).cast(t).alias(prefix + c) for c, t in VALUES.items()])

    both = values(after, "").join(values(before, "old_"), list(ROW_KEYS), "full")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in ("in", *VALUES)])
    change = F.when(F.col("old_in").isNull(), "added").when(F.col("in").isNull(), "removed").otherwise("changed")
    return both.filter(~same).select(*ROW_KEYS, change.alias("change"), *VALUES, *[f"old_{c}" for c in VALUES])


def refresh_report(inputs: Inputs, config: ReportConfig, store: str, newest: int | None = None) -> DataFrame:
    """Bring the stored report up to date with all loads since its last version; returns what changed.

    ``newest`` is the latest load stamp, if ``inputs`` are only the :func:`comparison_rows`.
    """
    spark = inputs.spark
    version, since = _log(spark, store)[-1]
    stored = stored_report(spark, store)
    newest = latest_load(inputs) if newest is None else newest
    if newest is None or newest <= since:
        return report_changes(stored.limit(0), stored.limit(0))
    seen = _with_feeds(inputs, lambda feed: feed.filter(_until(newest)))
    folder = f"{store}/keys/version={version + 1}"
    affected_clusters(RE.ReportPlan(seen, config), stored, since).write.mode("overwrite").parquet(folder)
    keys = spark.read.schema("cluster_key long").parquet(folder)
    part = Inputs(spark, inputs.location, seen._frames | {
        "cluster_week_sale": seen.cluster_sales.join(keys, "cluster_key", "left_semi").select(seen.cluster_sales.columns),
        "account_cluster_map": inputs.account_cluster.join(keys, "cluster_key", "left_semi")
        .select(inputs.account_cluster.columns)})
    cluster_report(RE.ReportPlan(part, config)).write.mode("overwrite").parquet(f"{store}/rows/version={version + 1}")
    _commit(spark, store, version + 1, newest)
    after = spark.read.schema(stored.schema).parquet(f"{store}/rows/version={version + 1}")
    return report_changes(stored.join(keys, "cluster_key", "left_semi"), after)


def report_refresh_after_load_job(spark: SparkSession, location: str, store: str | None = None,
                                  cutoff: dt.datetime | None = None, config: ReportConfig | None = None) -> DataFrame:
    """Refresh the report at ``store`` after the latest loads.

    A store without a report is started with the loads up to ``cutoff`` (by
    default those seen by the start of the day after the as-of day).
    """
    inputs, config = Inputs(spark, location), config or jobs.DEFAULT_CONFIG
    store = store or run_folder(spark, "stored_report")
    newest, log = latest_load(inputs), _log(spark, store)  # before any row is kept, so that no load is missed
    if log and (newest is None or newest <= log[-1][1]):
        return refresh_report(inputs, config, store, newest)  # which has nothing to compare
    with comparison_rows(inputs, config) as compared:
        if not log:
            start_report_store(compared, config, store, cutoff or default_cutoff(config.resolved_as_of()))
        return refresh_report(compared, config, store, newest)

"""Loading the raw feeds into tables: schema checks, quarantine, partitioned writes.

A load reads a feed under its declared schema (a missing column or a value
that cannot be cast fails the load), tags each row with a reject reason and
writes the feed once, partitioned by load status and week: the accepted rows
form a table partitioned by ``week_id`` and the rejected rows, with their
reason, a quarantine table beside it.  Each write replaces its target whole,
so a rerun gives the same tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossgrowth import config as C
from crossgrowth.sources.schemas import CALENDAR_KEYS, REFERENCE_TABLES, SCHEMAS
from crossgrowth.sources.tables import conform, read_input, table_path
from crossgrowth.session import warehouse_folder

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """Outcome of one feed load."""

    accepted: DataFrame
    rejected: DataFrame
    accepted_rows: int
    rejected_rows: int


class NotUnique(ValueError):
    """A calendar has a key value twice."""


def _reject_reason(df: DataFrame, calendar_weeks: DataFrame, check_unit: bool) -> Column:
    reason = (F.when(F.col("account_id").isNull(), F.lit("missing account_id"))
              .when(F.col("week_id").isNull(), F.lit("missing week_id"))
              .when(F.col("_cal_week").isNull(), F.lit("week_id not in calendar")))
    if check_unit:
        reason = reason.when(F.col("unit_id").isNotNull() & ~F.col("unit_id").isin(list(C.UNIT_IDS)),
                             F.lit("unknown unit_id"))
    return reason


def _write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


STATUS = "load_status"
ACCEPTED = "accepted"
REJECTED = "rejected"


def status_table(target: str, status: str) -> str:
    """Folder of the accepted (or rejected) rows of a load into ``target``."""
    return f"{target.rstrip('/')}/{STATUS}={status}"


def load_feed(spark: SparkSession, feed: DataFrame, name: str, fiscal_week: DataFrame,
              target: str) -> LoadResult:
    """Validate and write one feed (``cluster_week_sale`` or ``rep_dashboard``) in one pass.

    Every row is written once to ``target``, partitioned by ``load_status``
    and ``week_id``: ``target/load_status=accepted`` is the accepted table
    (partitioned by ``week_id``) and ``target/load_status=rejected`` the
    quarantine table with ``reject_reason``.  A single job reads the feed,
    and the counts are one grouped count of the written rows.
    """
    schema = SCHEMAS[name]
    rows = conform(feed, schema, name)
    weeks = fiscal_week.select(F.col("week_id").alias("_cal_week")).distinct()
    reason = _reject_reason(rows, weeks, name == "cluster_week_sale")
    # The calendar's week ids are bounded (one row per week), so they are
    # broadcast; a shuffle join on the week would leave only as many busy
    # tasks as there are weeks.
    tagged = (rows.join(F.broadcast(weeks), F.col("week_id") == F.col("_cal_week"), "left")
              .withColumn("reject_reason", reason)
              .withColumn(STATUS, F.when(F.col("reject_reason").isNull(), F.lit(ACCEPTED))
                          .otherwise(F.lit(REJECTED)))
              .drop("_cal_week"))
    # Rows of one status and week are brought together, large weeks split and
    # small ones joined, so that a feed in mixed order does not become a small
    # file per task and week.
    (tagged.hint("rebalance", F.col(STATUS), F.col("week_id")).sortWithinPartitions(STATUS, "week_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(STATUS, "week_id").parquet(target))
    written_schema = T.StructType(list(schema.fields) + [T.StructField("reject_reason", T.StringType()),
                                                         T.StructField(STATUS, T.StringType())])
    written = spark.read.schema(written_schema).parquet(target)
    columns = [f.name for f in schema.fields]
    accepted = written.filter(F.col(STATUS) == F.lit(ACCEPTED)).select(*columns)
    rejected = written.filter(F.col(STATUS) == F.lit(REJECTED)).select(*columns, "reject_reason")
    counts = {r[STATUS]: r["n"] for r in written.groupBy(STATUS).agg(F.count(F.lit(1)).alias("n")).collect()}
    result = LoadResult(accepted, rejected, counts.get(ACCEPTED, 0), counts.get(REJECTED, 0))
    log.info("%s: %d rows accepted, %d rejected", name, result.accepted_rows, result.rejected_rows)
    return result


def check_unique(df: DataFrame, key: str, name: str) -> None:
    """Fail if ``key`` has a value twice (or a NULL) in ``df``."""
    dup = df.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull()).limit(1).collect()
    if dup:
        raise NotUnique(f"{name} is not unique on {key}: {dup[0][key]!r}")


def load_reference_tables(spark: SparkSession, location: str, target: str,
                          names=REFERENCE_TABLES) -> DataFrame:
    """Write each dimension and calendar table to ``target/<name>``, replacing it.

    Returns one row per table with the number of rows written, read back from
    the written table.
    """
    counts = []
    for name in names:
        df = read_input(spark, name, location)
        if name in CALENDAR_KEYS:
            check_unique(df, CALENDAR_KEYS[name], name)
        path = f"{target.rstrip('/')}/{name}"
        _write_table(df, path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _tables_folder(spark: SparkSession) -> str:
    return f"{warehouse_folder(spark)}/crossgrowth"


def load_cluster_sales_job(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load the cluster sales feed at ``location`` into ``target`` (default: the warehouse)."""
    base = target or _tables_folder(spark)
    feed = spark.read.parquet(table_path(location, "cluster_week_sale"))
    weeks = read_input(spark, "fiscal_week", location)
    return load_feed(spark, feed, "cluster_week_sale", weeks, f"{base}/cluster_sales").accepted


def load_rep_sales_job(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load the rep dashboard feed at ``location`` into ``target`` (default: the warehouse)."""
    base = target or _tables_folder(spark)
    feed = spark.read.parquet(table_path(location, "rep_dashboard"))
    weeks = read_input(spark, "fiscal_week", location)
    return load_feed(spark, feed, "rep_dashboard", weeks, f"{base}/rep_sales").accepted


def load_reference_tables_job(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load the eight reference tables at ``location`` into ``target``."""
    return load_reference_tables(spark, location, f"{target or _tables_folder(spark)}/reference")


LOAD_CLUSTER_SALES_SQL = """
SELECT s.* FROM cluster_week_sale s
WHERE s.account_id IS NOT NULL AND s.week_id IS NOT NULL
  AND s.week_id IN (SELECT week_id FROM fiscal_week)
  AND (s.unit_id IS NULL OR s.unit_id IN (1, 2, 3))
"""

LOAD_REP_SALES_SQL = """
SELECT r.* FROM rep_dashboard r
WHERE r.account_id IS NOT NULL AND r.week_id IS NOT NULL
  AND r.week_id IN (SELECT week_id FROM fiscal_week)
"""

# One count per reference table.
LOAD_REFERENCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in REFERENCE_TABLES)

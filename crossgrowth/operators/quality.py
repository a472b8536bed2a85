"""Input checks: repeated rows, column profiles and key conflicts.

These audits find the data conditions that change the report's numbers: exact
repeats, cluster keys with several ids (totals then take maxima), accounts
mapped to several clusters or reps, and reps whose current employee row is
missing or doubled.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrowth import config as C
from crossgrowth.sources.schemas import CALENDAR_KEYS

log = logging.getLogger(__name__)


def count_copies(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, with its number of copies.

    NULLs group with NULLs; text compares as stored.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, NULL count and exact distinct non-NULL count of every input column.

    All tables are unpivoted into (table, column, value as text) and counted
    in two aggregations: per value (combined on the map side, so the shuffle
    carries each task's distinct values), then per column.  Text renderings
    of the declared types are one-to-one, so distinct counts are those of
    the values as stored; NULLs are counted apart.
    """
    parts = []
    for name, df in tables.items():
        cells = F.explode(F.array(*[
            F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
            for c in df.columns]))
        parts.append(df.select(F.lit(name.lower()).alias("table_name"), cells.alias("cell"))
                     .select("table_name", "cell.column_name", "cell.v"))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    per_value = cells.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("v").alias("distinct_values"))


def cluster_key_id_conflicts(cluster_sales: DataFrame) -> DataFrame:
    """Cluster keys seen with two or more cluster ids (NULL counted as an id)."""
    per_id = (cluster_sales.filter(F.col("cluster_key").isNotNull())
              .groupBy("cluster_key", "cluster_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per_id.groupBy("cluster_key")
            .agg(F.count(F.lit(1)).alias("ids"), F.sum("_n").alias("rows"))
            .filter(F.col("ids") >= 2))


def account_cluster_conflicts(account_cluster: DataFrame) -> DataFrame:
    """Accounts mapped to two or more (cluster key, cluster id) pairs, NULLs counted."""
    per_pair = (account_cluster.groupBy("account_id", "cluster_key", "cluster_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_pair.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("clusters"), F.sum("_n").alias("rows"))
            .filter(F.col("clusters") >= 2))


def employee_current_conflicts(employee: DataFrame, rep_sales: DataFrame) -> DataFrame:
    """Rep ids with no current employee row, or with several.

    Candidates are the distinct non-NULL rep ids of the dashboard and of the
    employee table, compared exactly.
    """
    per_rep = employee.groupBy("rep_id").agg(
        F.count_if(F.col("current_flag") == F.lit(C.CURRENT_EMPLOYEE_FLAG)).alias("current_rows"),
        F.count(F.lit(1)).alias("versions"))
    candidates = (rep_sales.select("rep_id").unionByName(employee.select("rep_id"))
                  .where(F.col("rep_id").isNotNull()).distinct())
    j = candidates.join(per_rep, "rep_id", "left")
    return (j.select("rep_id",
                     F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint").alias("current_rows"),
                     F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"))
            .filter(F.col("current_rows") != 1))


def territory_multi_rep(assignment: DataFrame, territory: DataFrame, sep: str = C.LIST_SEPARATOR) -> DataFrame:
    """Accounts that the assignment or territory table gives to two or more reps."""
    both = (assignment.select(F.lit("assignment").alias("source"), "account_id", "rep_id")
            .unionByName(territory.select(F.lit("territory").alias("source"), "account_id", "rep_id")))
    distinct_reps = both.where(F.col("rep_id").isNotNull()).distinct()
    return (distinct_reps.groupBy("source", "account_id")
            .agg(F.count(F.lit(1)).alias("reps"),
                 F.array_join(F.sort_array(F.collect_list("rep_id")), sep).alias("rep_ids"))
            .filter(F.col("reps") >= 2))


def calendar_duplicates(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Number of key values appearing more than once (or NULL) in each calendar."""
    out = {}
    for table, key in CALENDAR_KEYS.items():
        if table in tables:
            dup = (tables[table].groupBy(key).count()
                   .filter((F.col("count") > 1) | F.col(key).isNull()).count())
            out[table] = dup
    return out


def warn_on_calendar_duplicates(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Log a warning for every calendar that is not unique on its key."""
    dups = calendar_duplicates(tables)
    for table, n in dups.items():
        if n:
            log.warning("calendar %s is not unique on %s: %d repeated or NULL keys",
                        table, CALENDAR_KEYS[table], n)
    return dups


DEDUPE_CLUSTER_SALES_SQL = """
SELECT unit_name, unit_id, region_id, account_id, cluster_id, cluster_key, account_type, customer_name,
       rep_name, manager, week_id, cases, pieces, loaded_at, count(*) AS copies
FROM cluster_week_sale GROUP BY ALL
"""

DEDUPE_REP_SALES_SQL = """
SELECT unit_name, account_id, week_id, fiscal_year, region_name, site_id, rep_id, rep_name, manager,
       job_code, lookup_job_code, role, account_type, customer_code, ship_to_name, source, quantity,
       loaded_at, count(*) AS copies
FROM rep_dashboard GROUP BY ALL
"""

CLUSTER_KEY_ID_CONFLICTS_SQL = """
SELECT cluster_key, count(DISTINCT cluster_id) + max(CASE WHEN cluster_id IS NULL THEN 1 ELSE 0 END) AS ids,
       count(*) AS rows
FROM cluster_week_sale WHERE cluster_key IS NOT NULL
GROUP BY cluster_key
HAVING count(DISTINCT cluster_id) + max(CASE WHEN cluster_id IS NULL THEN 1 ELSE 0 END) >= 2
"""

ACCOUNT_CLUSTER_CONFLICTS_SQL = """
SELECT account_id, count(*) AS clusters, sum(n) AS rows
FROM (SELECT account_id, cluster_key, cluster_id, count(*) AS n FROM account_cluster_map GROUP BY ALL) p
GROUP BY account_id HAVING count(*) >= 2
"""

EMPLOYEE_CURRENT_CONFLICTS_SQL = """
WITH c AS (SELECT rep_id FROM rep_dashboard WHERE rep_id IS NOT NULL
           UNION SELECT rep_id FROM employee_version WHERE rep_id IS NOT NULL),
e AS (SELECT rep_id, count(*) FILTER (WHERE current_flag = 'Y') AS current_rows, count(*) AS versions
      FROM employee_version GROUP BY rep_id)
SELECT c.rep_id, coalesce(e.current_rows, 0) AS current_rows, coalesce(e.versions, 0) AS versions
FROM c LEFT JOIN e ON c.rep_id = e.rep_id
WHERE coalesce(e.current_rows, 0) <> 1
"""

TERRITORY_MULTI_REP_SQL = """
WITH b AS (SELECT DISTINCT 'assignment' AS source, account_id, rep_id FROM account_rep WHERE rep_id IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'territory' AS source, account_id, rep_id FROM territory_map WHERE rep_id IS NOT NULL)
SELECT source, account_id, count(*) AS reps, string_agg(rep_id, ' / ' ORDER BY rep_id) AS rep_ids
FROM b GROUP BY source, account_id HAVING count(*) >= 2
"""


def _profile_sql() -> str:
    from crossgrowth.sources.schemas import SCHEMAS
    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


# One branch per declared column of the ten inputs.
INPUT_PROFILE_SQL = _profile_sql()

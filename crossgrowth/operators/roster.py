"""The dashboard roster: which rep the sales dashboard shows per cluster.

The roster reads the dashboard a second way, by the row's own week number and
fiscal year, keeps the two reported units and the local account types, and
enriches rows with the job role, the account's cluster and the site's region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrowth import config as C
from crossgrowth.functions.columns import (
    join_lists,
    list_parts,
    stripped_customer_name,
    unit_id_from_name,
    unit_label,
)
from crossgrowth.operators.fiscal import WINDOW_CTES_SQL


def clean_customer_names(rep_sales: DataFrame) -> DataFrame:
    """Add ``customer_name``: the ship-to name without its code prefix, upper-cased.

    The prefix ``'<code> - '`` is not checked: a name without it still loses
    that many characters, and a shorter name gives ''.
    """
    return rep_sales.withColumn("customer_name", F.upper(stripped_customer_name()))


def recode_units(rep_sales: DataFrame) -> DataFrame:
    """Add ``unit_id`` from the dashboard unit name and ``unit_label`` from the id."""
    return rep_sales.withColumn("unit_id", unit_id_from_name()).withColumn("unit_label", unit_label())


def enrich_rep_sales(window_rows: DataFrame, job_class: DataFrame, account_cluster: DataFrame,
                     site: DataFrame, unit_names=C.ROSTER_UNIT_NAMES,
                     account_types=C.LOCAL_ACCOUNT_TYPES, role: str = C.REP_ROLE) -> DataFrame:
    """Star join of dashboard rows to job role, account cluster and site.

    Keeps the reported units' exact unit names and the local account types,
    rows whose lookup job code has the rep role, accounts with a cluster
    mapping and known sites.  Repeated dimension rows multiply, as inner joins
    do.  Adds the site's ``region_id`` and the mapping's cluster key and id.
    """
    rows = window_rows.filter(F.col("unit_name").isin(list(unit_names))
                              & F.col("account_type").isin(list(account_types)))
    jobs = job_class.filter(F.col("role") == F.lit(role)).select(F.col("job_code").alias("_job_code"))
    clusters = account_cluster.select(
        F.col("account_id").alias("_account"), "cluster_key", "cluster_id")
    sites = site.select(F.col("site_id").alias("_site"), "region_id")
    j = (rows.join(jobs, F.col("lookup_job_code") == F.col("_job_code"))
         .join(clusters, F.col("account_id") == F.col("_account"))
         .join(sites, F.col("site_id") == F.col("_site")))
    return j.select(*window_rows.columns, "region_id", "cluster_key", "cluster_id")


ROSTER_GROUP_COLUMNS = ("unit_name", "region_id", "account_id", "cluster_id", "cluster_key",
                        "account_type", "customer_name", "manager", "rep_name", "rep_id",
                        "fiscal_year", "source")


def roster_detail(enriched: DataFrame, by=()) -> DataFrame:
    """Dashboard quantity per unit, region, account, cluster, type, customer, rep, year, source.

    Groups on the values as stored, then upper-cases customer, rep name and
    rep id, so case variants stay separate rows.  Columns ``by`` are further keys.
    """
    g = (enriched.withColumn("customer_name", stripped_customer_name())
         .groupBy(*by, *ROSTER_GROUP_COLUMNS)
         .agg(F.sum("quantity").alias("quantity")))
    return g.select(
        *by, "unit_name", unit_id_from_name().alias("unit_id"), "region_id", "account_id", "cluster_id",
        "cluster_key", "account_type", F.upper("customer_name").alias("customer_name"), "manager",
        F.upper("rep_name").alias("rep_name"), F.upper("rep_id").alias("rep_id"), "fiscal_year",
        "source", "quantity")


ROLLUP_KEYS = ("unit_name", "unit_id", "cluster_id", "cluster_key", "rep_id")


def roster_rollup(detail: DataFrame, sep: str = C.LIST_SEPARATOR, by=()) -> DataFrame:
    """Per unit, cluster and rep: region, manager, name and ordered lists.

    Lists of accounts, account types, customers and sources hold distinct
    values ordered by the smallest account id at which each occurs.  Columns
    ``by`` are further keys.
    """
    lists = {"account_ids": "account_id", "account_types": "account_type", "customer_names": "customer_name",
             "sources": "source"}
    maxima = ("region_id", "manager", "rep_name")
    keys = (*by, *ROLLUP_KEYS)
    parts = list_parts(detail.filter(F.col("rep_id").isNotNull()), keys, lists, maxima=maxima)
    return join_lists(parts, keys, lists, maxima, sep=sep)


# DuckDB statements of these operators, over the inputs registered under their
# names.  Spark upper-cases with full Unicode case mapping (sharp s becomes
# 'SS'); DuckDB keeps one letter, so the statements spell that mapping out.
CLEAN_CUSTOMER_NAMES_SQL = """
SELECT *, upper(replace(substr(ship_to_name, length(customer_code) + 4), 'ß', 'SS')) AS customer_name FROM rep_dashboard
"""

RECODE_UNITS_SQL = """
SELECT *, CASE WHEN substr(unit_name, 1, 1) = 'F' THEN 2 ELSE 3 END AS unit_id,
       CASE WHEN substr(unit_name, 1, 1) = 'F' THEN 'FP' ELSE 'B|N' END AS unit_label
FROM rep_dashboard
"""

_ENRICHED_CTE_SQL = WINDOW_CTES_SQL + """, enriched AS (
    SELECT r.*, s.region_id, m.cluster_key, m.cluster_id
    FROM rep_dashboard r
    JOIN ctx c ON r.fiscal_year IN (c.y, c.y - 1)
    JOIN job_code_class j ON j.job_code = r.lookup_job_code AND j.role = 'SC'
    JOIN account_cluster_map m ON m.account_id = r.account_id
    JOIN site_detail s ON s.site_id = r.site_id
    WHERE r.week_id % 100 BETWEEN (CASE WHEN {start} = 0 THEN 1 ELSE {start} END)
                              AND (CASE WHEN {end} = 0 THEN c.cur_week ELSE {end} END)
      AND r.unit_name IN ('Fresh', 'Butcher')
      AND r.account_type IN ('TRS', 'TRP', 'LCC', 'BID', 'OTH')
), detail AS (
    SELECT unit_name, CASE WHEN substr(unit_name, 1, 1) = 'F' THEN 2 ELSE 3 END AS unit_id, region_id,
           account_id, cluster_id, cluster_key, account_type, upper(replace(cname, 'ß', 'SS')) AS customer_name, manager,
           upper(replace(rep_name, 'ß', 'SS')) AS rep_name, upper(replace(rep_id, 'ß', 'SS')) AS rep_id, fiscal_year, source,
           CAST(SUM(quantity) AS DECIMAL(28,2)) AS quantity
    FROM (SELECT *, substr(ship_to_name, length(customer_code) + 4) AS cname FROM enriched) e
    GROUP BY unit_name, region_id, account_id, cluster_id, cluster_key, account_type, cname, manager,
             rep_name, rep_id, fiscal_year, source
)
"""

ENRICH_REP_SALES_SQL = _ENRICHED_CTE_SQL + "SELECT * FROM enriched"

ROSTER_DETAIL_SQL = _ENRICHED_CTE_SQL + "SELECT * FROM detail"


def _list_sql(value: str, keys: str, source: str, alias: str) -> str:
    """DuckDB list of distinct ``value``s ordered by their smallest account id."""
    return f"""
    SELECT {keys}, string_agg(v, ' / ' ORDER BY k NULLS LAST, v) AS {alias}
    FROM (SELECT {keys}, {value} AS v, min(account_id) AS k FROM {source}
          WHERE {value} IS NOT NULL GROUP BY {keys}, {value}) x
    GROUP BY {keys}
    """


_ROLLUP_KEYS_SQL = "unit_name, unit_id, cluster_id, cluster_key, rep_id"


def _null_safe_join(keys: str, left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k.strip()} IS NOT DISTINCT FROM {right}.{k.strip()}" for k in keys.split(","))


ROSTER_ROLLUP_SQL = _ENRICHED_CTE_SQL + f""", d AS (SELECT * FROM detail WHERE rep_id IS NOT NULL),
base AS (
    SELECT {_ROLLUP_KEYS_SQL}, max(region_id) AS region_id, max(manager) AS manager, max(rep_name) AS rep_name
    FROM d GROUP BY {_ROLLUP_KEYS_SQL}
),
l1 AS ({_list_sql('account_id', _ROLLUP_KEYS_SQL, 'd', 'account_ids')}),
l2 AS ({_list_sql('account_type', _ROLLUP_KEYS_SQL, 'd', 'account_types')}),
l3 AS ({_list_sql('customer_name', _ROLLUP_KEYS_SQL, 'd', 'customer_names')}),
l4 AS ({_list_sql('source', _ROLLUP_KEYS_SQL, 'd', 'sources')})
SELECT base.*, l1.account_ids, l2.account_types, l3.customer_names, l4.sources
FROM base
LEFT JOIN l1 ON {_null_safe_join(_ROLLUP_KEYS_SQL, 'base', 'l1')}
LEFT JOIN l2 ON {_null_safe_join(_ROLLUP_KEYS_SQL, 'base', 'l2')}
LEFT JOIN l3 ON {_null_safe_join(_ROLLUP_KEYS_SQL, 'base', 'l3')}
LEFT JOIN l4 ON {_null_safe_join(_ROLLUP_KEYS_SQL, 'base', 'l4')}
"""

"""Cluster-level operators: unit totals per customer cluster and their joins.

A customer cluster groups the accounts of one customer location across the
three business units.  The report totals each unit's volume per cluster over
the comparison weeks (unit 1 and 2 in cases, unit 3 in pieces) and compares
this year with last year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrowth import config as C
from crossgrowth.functions.columns import col_volume, sum_if
from crossgrowth.operators.fiscal import LY, TY, WINDOW_CTES_SQL

MEASURES = ("unit1_ty", "unit1_ly", "unit2_ty", "unit2_ly", "unit3_ty", "unit3_ly")
CLUSTER_SALES_COLUMNS = (
    "unit_name", "unit_id", "region_id", "account_id", "cluster_id", "cluster_key",
    "account_type", "customer_name", "rep_name", "manager", "week_id", "cases",
    "pieces", "loaded_at",
)


def unit_volume(sales: DataFrame) -> DataFrame:
    """Add ``volume``: pieces for the piece unit, cases for any other unit."""
    return sales.withColumn("volume", col_volume())


def in_scope_sales(sales: DataFrame, units=C.REPORTED_UNITS,
                   account_types=C.LOCAL_ACCOUNT_TYPES) -> DataFrame:
    """Sales that can earn report rows.

    Reported units with a local account type (exact match), or any sale
    without a cluster key.
    """
    keep = ((F.col("unit_id").isin(list(units)) & F.col("account_type").isin(list(account_types)))
            | F.col("cluster_key").isNull())
    return sales.filter(keep)


def _unit_year_sums(value_of_unit) -> list[Column]:
    ty, ly = F.col("period") == F.lit(TY), F.col("period") == F.lit(LY)
    out = []
    for u in C.UNIT_IDS:
        is_u = F.col("unit_id") == F.lit(u)
        out.append(sum_if(ty & is_u, value_of_unit(u)).alias(f"unit{u}_ty"))
        out.append(sum_if(ly & is_u, value_of_unit(u)).alias(f"unit{u}_ly"))
    return out


def _unit_measure(u: int) -> Column:
    return F.col("pieces") if u == C.PIECE_UNIT else F.col("cases")


def cluster_unit_totals(window_sales: DataFrame, by=()) -> DataFrame:
    """Six sums, 3 units x 2 years, per (cluster_key, cluster_id), and columns ``by`` if given.

    Input rows carry ``period``.  All account types and reps count; NULL keys
    and ids are groups of their own.  The aggregation is partial on the map
    side, so a cluster holding a large share of the rows is combined locally
    before the shuffle.
    """
    return window_sales.groupBy(*by, "cluster_key", "cluster_id").agg(*_unit_year_sums(_unit_measure))


def totals_excluding_unit(window_sales: DataFrame) -> DataFrame:
    """Per (cluster_key, cluster_id), each year's volume of all units but one."""
    ty, ly = F.col("period") == F.lit(TY), F.col("period") == F.lit(LY)
    unit = F.col("unit_id")
    vol = col_volume()
    aggs = []
    for u in C.UNIT_IDS:
        other = unit.isNotNull() & (unit != F.lit(u))
        aggs.append(sum_if(ty & other, vol).alias(f"excl_unit{u}_ty"))
        aggs.append(sum_if(ly & other, vol).alias(f"excl_unit{u}_ly"))
    return window_sales.groupBy("cluster_key", "cluster_id").agg(*aggs)


def key_maxima(totals: DataFrame, by=()) -> DataFrame:
    """Each measure's largest subtotal per cluster key (NULL keys one group), and columns ``by`` if given."""
    return totals.groupBy(*by, "cluster_key").agg(*[F.max(m).alias(m) for m in MEASURES])


def spread_cluster_max(totals: DataFrame) -> DataFrame:
    """Replace each measure by its maximum over the rows of the same cluster key.

    A key with two ids therefore shows each measure's largest subtotal, not
    the sum, as the report does.  Built as an aggregate joined back on the key
    (NULL-safe) rather than a window, so a key with very many ids is combined
    in partial aggregates and split by adaptive skew handling instead of
    landing in one window partition.
    """
    maxima = key_maxima(totals).withColumnRenamed("cluster_key", "_key")
    return (totals.select("cluster_key", "cluster_id")
            .join(maxima, F.col("cluster_key").eqNullSafe(F.col("_key")))
            .drop("_key"))


def attach_cluster_totals(sales: DataFrame, totals: DataFrame) -> DataFrame:
    """Right-join sales to cluster totals on the cluster key.

    Every sale pairs with every totals row of its (non-NULL) key; totals rows
    without a sale appear once with the sale columns NULL.  ``cluster_id`` is
    the sale's, else the totals'; ``totals_key``/``totals_id`` are the totals
    row's own.

    Written as an inner join plus the unmatched totals (an anti join against
    the sales' distinct keys) instead of one right outer join: the sales side
    of an outer join cannot be split when one key holds a large share of the
    rows, while both sides of an inner join can.
    """
    t = totals.withColumnRenamed("cluster_key", "totals_key").withColumnRenamed("cluster_id", "totals_id")
    sale_cols = [c for c in sales.columns]
    matched = sales.join(t, F.col("cluster_key") == F.col("totals_key"))
    sale_keys = sales.select(F.col("cluster_key").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    unmatched = t.join(sale_keys, F.col("totals_key") == F.col("_key"), "left_anti")
    for c, dtype in sales.dtypes:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(dtype))
    out_cols = sale_cols + ["totals_key", "totals_id", *MEASURES]
    both = matched.select(*out_cols).unionByName(unmatched.select(*out_cols))
    return both.withColumn("cluster_id", F.coalesce(F.col("cluster_id"), F.col("totals_id")))


def own_shared_columns(unit: Column, u1_ty, u1_ly, u2_ty, u2_ly, u3_ty, u3_ly) -> dict[str, Column]:
    """Own and shared volume of a reported unit from its cluster's unit totals.

    ``own`` is the unit's own total; ``shared`` is the three totals minus own,
    adding cases and pieces without conversion.  Outside units 2 and 3 own is
    NULL, and so is shared.
    """
    own_ty = F.when(unit == F.lit(C.CASE_UNIT), u2_ty).when(unit == F.lit(C.PIECE_UNIT), u3_ty)
    own_ly = F.when(unit == F.lit(C.CASE_UNIT), u2_ly).when(unit == F.lit(C.PIECE_UNIT), u3_ly)
    shared_ty = (u1_ty + u2_ty + u3_ty - own_ty).cast("decimal(30,2)")
    shared_ly = (u1_ly + u2_ly + u3_ly - own_ly).cast("decimal(30,2)")
    return {"own_ty": own_ty, "own_ly": own_ly, "shared_ty": shared_ty, "shared_ly": shared_ly}


def own_and_shared_volume(totals: DataFrame) -> DataFrame:
    """Two rows per totals row, units 2 and 3, with own and shared volume."""
    t = totals.withColumn("unit_id", F.explode(F.array(F.lit(C.CASE_UNIT), F.lit(C.PIECE_UNIT))))
    cols = own_shared_columns(F.col("unit_id"), *[F.col(m) for m in MEASURES])
    t = t.withColumns(cols)
    return t.select(
        "cluster_key", "cluster_id", "unit_id",
        F.col("own_ty").cast("decimal(28,2)").alias("own_ty"),
        F.col("own_ly").cast("decimal(28,2)").alias("own_ly"),
        (F.col("own_ty") - F.col("own_ly")).cast("decimal(29,2)").alias("own_growth"),
        "shared_ty", "shared_ly",
        (F.col("shared_ty") - F.col("shared_ly")).cast("decimal(31,2)").alias("shared_growth"),
    )


def growth_columns(totals: DataFrame) -> DataFrame:
    """Absolute growth, ``ty - ly``, of each unit and of their sum."""
    g = {f"unit{u}_growth": (F.col(f"unit{u}_ty") - F.col(f"unit{u}_ly")) for u in C.UNIT_IDS}
    total = (g["unit1_growth"] + g["unit2_growth"] + g["unit3_growth"]).cast("decimal(31,2)")
    return totals.select("cluster_key", "cluster_id",
                         *[c.cast("decimal(29,2)").alias(n) for n, c in g.items()],
                         total.alias("total_growth"))


# DuckDB statements, over the inputs registered under their names.
_UNIT_SUMS_SQL = """
    SUM(CASE WHEN period = 'TY' AND unit_id = 1 THEN cases ELSE 0 END) AS unit1_ty,
    SUM(CASE WHEN period = 'LY' AND unit_id = 1 THEN cases ELSE 0 END) AS unit1_ly,
    SUM(CASE WHEN period = 'TY' AND unit_id = 2 THEN cases ELSE 0 END) AS unit2_ty,
    SUM(CASE WHEN period = 'LY' AND unit_id = 2 THEN cases ELSE 0 END) AS unit2_ly,
    SUM(CASE WHEN period = 'TY' AND unit_id = 3 THEN pieces ELSE 0 END) AS unit3_ty,
    SUM(CASE WHEN period = 'LY' AND unit_id = 3 THEN pieces ELSE 0 END) AS unit3_ly
"""

_TOTALS_CTE_SQL = WINDOW_CTES_SQL + f""", ws AS (
    SELECT s.*, w.period FROM cluster_week_sale s JOIN win w ON s.week_id = w.week_id
), totals AS (
    SELECT cluster_key, cluster_id, {_UNIT_SUMS_SQL} FROM ws GROUP BY cluster_key, cluster_id
)
"""

_DEC28 = ", ".join(f"CAST({m} AS DECIMAL(28,2)) AS {m}" for m in MEASURES)

CLUSTER_UNIT_TOTALS_SQL = _TOTALS_CTE_SQL + f"SELECT cluster_key, cluster_id, {_DEC28} FROM totals"

SPREAD_CLUSTER_MAX_SQL = _TOTALS_CTE_SQL + "SELECT cluster_key, cluster_id, " + ", ".join(
    f"CAST(MAX({m}) OVER (PARTITION BY cluster_key) AS DECIMAL(28,2)) AS {m}" for m in MEASURES) + " FROM totals"

GROWTH_COLUMNS_SQL = _TOTALS_CTE_SQL + """
SELECT cluster_key, cluster_id,
       CAST(unit1_ty - unit1_ly AS DECIMAL(29,2)) AS unit1_growth,
       CAST(unit2_ty - unit2_ly AS DECIMAL(29,2)) AS unit2_growth,
       CAST(unit3_ty - unit3_ly AS DECIMAL(29,2)) AS unit3_growth,
       CAST((unit1_ty - unit1_ly) + (unit2_ty - unit2_ly) + (unit3_ty - unit3_ly) AS DECIMAL(31,2)) AS total_growth
FROM totals
"""

OWN_AND_SHARED_VOLUME_SQL = _TOTALS_CTE_SQL + """
, units AS (SELECT 2 AS unit_id UNION ALL SELECT 3)
, o AS (
    SELECT t.*, u.unit_id,
           CASE u.unit_id WHEN 2 THEN unit2_ty ELSE unit3_ty END AS own_ty,
           CASE u.unit_id WHEN 2 THEN unit2_ly ELSE unit3_ly END AS own_ly
    FROM totals t CROSS JOIN units u
)
SELECT cluster_key, cluster_id, unit_id,
       CAST(own_ty AS DECIMAL(28,2)) AS own_ty, CAST(own_ly AS DECIMAL(28,2)) AS own_ly,
       CAST(own_ty - own_ly AS DECIMAL(29,2)) AS own_growth,
       CAST(unit1_ty + unit2_ty + unit3_ty - own_ty AS DECIMAL(30,2)) AS shared_ty,
       CAST(unit1_ly + unit2_ly + unit3_ly - own_ly AS DECIMAL(30,2)) AS shared_ly,
       CAST((unit1_ty + unit2_ty + unit3_ty - own_ty) - (unit1_ly + unit2_ly + unit3_ly - own_ly) AS DECIMAL(31,2)) AS shared_growth
FROM o
"""

TOTALS_EXCLUDING_UNIT_SQL = WINDOW_CTES_SQL + """, ws AS (
    SELECT s.*, w.period, CASE WHEN s.unit_id = 3 THEN s.pieces ELSE s.cases END AS volume
    FROM cluster_week_sale s JOIN win w ON s.week_id = w.week_id
)
SELECT cluster_key, cluster_id,
""" + ",\n".join(
    f"CAST(SUM(CASE WHEN period = '{p}' AND unit_id IS NOT NULL AND unit_id <> {u} THEN volume ELSE 0 END)"
    f" AS DECIMAL(28,2)) AS excl_unit{u}_{p.lower()}"
    for u in C.UNIT_IDS for p in (TY, LY)) + """
FROM ws GROUP BY cluster_key, cluster_id
"""

ATTACH_CLUSTER_TOTALS_SQL = _TOTALS_CTE_SQL + f"""
SELECT s.unit_name, s.unit_id, s.region_id, s.account_id, COALESCE(s.cluster_id, t.cluster_id) AS cluster_id,
       s.cluster_key, s.account_type, s.customer_name, s.rep_name, s.manager, s.week_id, s.cases, s.pieces,
       s.loaded_at, t.cluster_key AS totals_key, t.cluster_id AS totals_id,
       {", ".join(f"CAST(t.{m} AS DECIMAL(28,2)) AS {m}" for m in MEASURES)}
FROM ws s RIGHT JOIN totals t ON s.cluster_key = t.cluster_key
"""

IN_SCOPE_SALES_SQL = """
SELECT * FROM cluster_week_sale
WHERE (unit_id IN (2, 3) AND account_type IN ('TRS', 'TRP', 'LCC', 'BID', 'OTH')) OR cluster_key IS NULL
"""

UNIT_VOLUME_SQL = """
SELECT *, CASE WHEN unit_id = 3 THEN pieces ELSE cases END AS volume FROM cluster_week_sale
"""

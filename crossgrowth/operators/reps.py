"""Rep-level operators: eligible dashboard sales, territory growth, attribution.

A rep "qualifies" when the quantity credited to them on the sales dashboard
over the comparison weeks grew against last year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth import config as C
from crossgrowth.functions.columns import starts_with_any, sum_if
from crossgrowth.operators.fiscal import LY, TY, WINDOW_CTES_SQL, ComparisonWindow, yoy_week_window


def eligible_rep_sales(rep_sales: DataFrame, window: ComparisonWindow,
                       role: str = C.REP_ROLE,
                       unit_initials=C.QUALIFYING_UNIT_INITIALS) -> DataFrame:
    """Dashboard rows that count towards rep qualification.

    Window weeks from the calendar, a job code, the exact role and a unit name
    whose first character is one of ``unit_initials`` (case-sensitive).  All
    account types count.  Adds ``period``.
    """
    kept = rep_sales.filter(
        F.col("job_code").isNotNull()
        & (F.col("role") == F.lit(role))
        & starts_with_any("unit_name", unit_initials))
    return yoy_week_window(kept, window, with_year=False)


def rep_qualification(eligible: DataFrame, by=()) -> DataFrame:
    """Territory quantity per raw rep id, and columns ``by`` if given, this year against last.

    ``qualified`` is ``ty > ly``, so a tie fails.  The rep id keeps its case
    and blanks, and NULL is a group of its own.
    """
    ty, ly = F.col("period") == F.lit(TY), F.col("period") == F.lit(LY)
    q = F.col("quantity")
    agg = eligible.groupBy(*by, "rep_id").agg(
        F.max("region_name").alias("region_name"),
        F.max("rep_name").alias("rep_name"),
        F.max("role").alias("role"),
        sum_if(ty, q).alias("ty"),
        sum_if(ly, q).alias("ly"),
    )
    return agg.select(
        *by, "rep_id", "region_name", "rep_name", "role", "ty", "ly",
        (F.col("ty") - F.col("ly")).alias("growth"),
        (F.col("ty") > F.col("ly")).alias("qualified"),
    )


def drop_placeholder_reps(df: DataFrame, name_col: str = "rep_name",
                          names=C.PLACEHOLDER_REP_NAMES) -> DataFrame:
    """Drop rows whose upper-cased rep name is a placeholder, or is NULL."""
    return df.filter(~F.upper(F.col(name_col)).isin(list(names)))


def _reps_of(lookup: DataFrame, keys: dict[str, str], rep_id: str, name: str, prefix: str, dedupe: bool) -> DataFrame:
    """A row for each rep that ``lookup`` names for a key, with its place among them.

    Besides the renamed keys, columns (all with ``prefix``): ``rep``, the
    upper-cased id; ``name``; ``at``, the row's number, those without an id
    first; ``new``, whether it is the first with its id; ``reps``, all ids.
    """
    entry = F.struct(F.upper(rep_id).alias("rep"), F.col(name).alias("name"), F.col(rep_id).alias("raw"))
    gathered = F.collect_set(entry) if dedupe else F.collect_list(entry)
    named = [F.col(f"key.{c}").alias(prefix + c) for c in keys]
    before = F.get("all", F.col("at") - 1)["rep"]
    # Grouped by one struct, rows are shuffled once more for the join by its fields;
    # adaptive execution can split a hot account only between two such shuffles.
    return (lookup.groupBy(F.struct(*[F.col(source).alias(c) for c, source in keys.items()]).alias("key"))
            .agg(F.sort_array(gathered).alias("all"))
            .select("*", F.posexplode("all").alias("at", "e"))
            .select(*named, F.col("e.rep").alias(prefix + "rep"), F.col("e.name").alias(prefix + "name"),
                    F.col("at").alias(prefix + "at"),
                    ((F.col("at") == 0) | ~before.eqNullSafe(F.col("e.rep"))).alias(prefix + "new"),
                    F.col("all.rep").alias(prefix + "reps")))


def _counts_once() -> Column:
    """Of the rows that credit a sale to the same rep id, one is true.

    The row whose id comes from one source stands for all rows of the sources
    after it, unless an earlier source gives that id too.
    """
    alone = lambda source: F.coalesce(F.col(source + "at") == 0, F.lit(True))
    new = lambda source: F.coalesce(source + "new", F.lit(True))
    known = lambda source, rep: F.coalesce(F.array_contains(source + "reps", F.col(rep)), F.lit(False))
    return (F.when(F.col("e_rep").isNotNull(), new("e_") & alone("a_") & alone("t_"))
            .when(F.col("a_rep").isNotNull(), alone("e_") & new("a_") & alone("t_") & ~known("e_", "a_rep"))
            .otherwise(alone("e_") & alone("a_") & new("t_") & ~known("e_", "t_rep") & ~known("a_", "t_rep")))


def attribute_reps(sales: DataFrame, eligible: DataFrame, assignment: DataFrame,
                   territory: DataFrame, dedupe: bool = True,
                   units=C.REPORTED_UNITS, counted: str | None = None) -> DataFrame:
    """Credit each sale to a rep by ranked sources.

    Rep id: the eligible dashboard rows of the sale's account and week, then
    the account's assigned rep, then its territory.  Rep name: dashboard,
    assignment, the sale's own name, territory name.  Assignment and territory
    apply to the reported units only.  Each combination of matches gives a row.
    With ``dedupe`` each lookup is first reduced to its distinct rows, so a
    repeated dashboard row does not multiply the sale.

    A sale can so have several rows with the same rep id.  ``counted`` names a
    flag to add that is true on one of them, for sums of volume by rep.  Without
    ``dedupe`` every match counts.

    Rep, manager and customer names are upper-cased.  The three lookups are
    left joins on the sale side, which adaptive execution can split when an
    account or week is heavily skewed.
    """
    e = _reps_of(eligible, {"account": "account_id", "week": "week_id"}, "rep_id", "rep_name", "e_", dedupe)
    a = _reps_of(assignment, {"account": "account_id"}, "rep_id", "rep_name", "a_", dedupe)
    t = _reps_of(territory, {"account": "account_id"}, "rep_id", "territory_name", "t_", dedupe)
    reported = F.col("unit_id").isin(list(units))
    j = (sales
         .join(e, (F.col("account_id") == F.col("e_account")) & (F.col("week_id") == F.col("e_week")), "left")
         .join(a, (F.col("account_id") == F.col("a_account")) & reported, "left")
         .join(t, (F.col("account_id") == F.col("t_account")) & reported, "left"))
    out = j.withColumns({
        "rep_name": F.upper(F.coalesce("e_name", "a_name", "rep_name", "t_name")),
        "manager": F.upper("manager"),
        "customer_name": F.upper("customer_name"),
        "rep_id": F.coalesce("e_rep", "a_rep", "t_rep"),
    } | ({counted: _counts_once() if dedupe else F.lit(True)} if counted else {}))
    return out.select(*sales.columns, *[c for c in ("rep_id", counted) if c and c not in sales.columns])


def current_employees(employee: DataFrame) -> DataFrame:
    """Current employee rows with a non-empty user name."""
    return employee.filter((F.col("current_flag") == F.lit(C.CURRENT_EMPLOYEE_FLAG))
                           & (F.col("rep_id") != F.lit("")))


def lookup_current_employee(rep_sales: DataFrame, employee: DataFrame) -> DataFrame:
    """Current employee number of each rep id seen on the dashboard.

    One row per distinct upper-cased dashboard rep id and current employee row
    with exactly that id.  A rep with two current rows gets two rows; with
    none, one row with a NULL number.
    """
    ids = rep_sales.select(F.upper("rep_id").alias("rep_id")).where(F.col("rep_id").isNotNull()).distinct()
    emp = current_employees(employee).select(
        F.col("rep_id").alias("_emp_id"), "employee_number")
    return (ids.join(emp, F.col("rep_id") == F.col("_emp_id"), "left")
            .select("rep_id", "employee_number"))


def attach_qualification(report_rows: DataFrame, qualification: DataFrame, by=()) -> DataFrame:
    """Attach territory growth and the qualification flag by rep id, and columns ``by`` if given.

    An inner join: report rows whose (upper-cased) rep id is not a raw
    qualification rep id are dropped, as the report does.
    """
    keys = (*by, "rep_id")
    q = qualification.select(*[F.col(k).alias(f"_q_{k}") for k in keys],
                             F.col("ty").alias("territory_ty"), F.col("ly").alias("territory_ly"),
                             F.col("growth").alias("territory_growth"), "qualified")
    return (report_rows.join(q, [F.col(k) == F.col(f"_q_{k}") for k in keys], "inner")
            .drop(*[f"_q_{k}" for k in keys]))


def reps_not_sharing(spark: SparkSession, qualification: DataFrame, report: DataFrame) -> DataFrame:
    """Qualification reps with no report row.

    ``NOT IN`` semantics: when the report is empty every rep is kept, a NULL
    qualification rep id included; otherwise a NULL id is dropped, and a NULL
    report id would drop every rep.  Written as an equality anti join, which
    the planner runs as a hash or sort-merge join by size, plus one one-row
    count of the report's ids, instead of a null-aware anti join, which
    needs the report's ids broadcast and otherwise compares every pair.
    """
    return spark.sql(
        """
        SELECT region_name, rep_id, rep_name, coalesce(role, '') AS role,
               ty, ly, growth, qualified
        FROM {q} q
        WHERE NOT EXISTS (SELECT 1 FROM {r} r WHERE r.rep_id = q.rep_id)
          AND (SELECT CASE WHEN count(*) = 0 THEN 'all' WHEN count(*) = count(rep_id) THEN 'known' END FROM {r})
              IN ('all', CASE WHEN q.rep_id IS NOT NULL THEN 'known' END)
        """, q=qualification, r=report.select("rep_id"))


# DuckDB statements of these operators, over the inputs registered under their
# names.  Spark upper-cases with full Unicode case mapping (sharp s becomes
# 'SS'); DuckDB keeps one letter, so the statements spell that mapping out.
ELIGIBLE_FILTER_SQL = """
    r.job_code IS NOT NULL AND r.role = 'SC' AND substr(r.unit_name, 1, 1) IN ('B', 'F')
"""

ELIGIBLE_REP_SALES_SQL = WINDOW_CTES_SQL + f"""
SELECT r.*, w.period FROM rep_dashboard r JOIN win w ON r.week_id = w.week_id
WHERE {ELIGIBLE_FILTER_SQL}
"""

REP_QUALIFICATION_SQL = WINDOW_CTES_SQL + f""", el AS (
    SELECT r.*, w.period FROM rep_dashboard r JOIN win w ON r.week_id = w.week_id
    WHERE {ELIGIBLE_FILTER_SQL}
), g AS (
    SELECT rep_id, MAX(region_name) AS region_name, MAX(rep_name) AS rep_name, MAX(role) AS role,
           SUM(CASE WHEN period = 'TY' THEN quantity ELSE 0 END) AS ty,
           SUM(CASE WHEN period = 'LY' THEN quantity ELSE 0 END) AS ly
    FROM el GROUP BY rep_id
)
SELECT rep_id, region_name, rep_name, role, CAST(ty AS DECIMAL(28,2)) AS ty, CAST(ly AS DECIMAL(28,2)) AS ly,
       CAST(ty - ly AS DECIMAL(29,2)) AS growth, ty > ly AS qualified
FROM g
"""

DROP_PLACEHOLDER_REPS_SQL = """
SELECT * FROM rep_dashboard WHERE upper(replace(rep_name, 'ß', 'SS')) NOT IN ('SERVICE ACCOUNT', '')
"""

ATTRIBUTE_REPS_SQL = WINDOW_CTES_SQL + f""", ws AS (
    SELECT s.*, w.period FROM cluster_week_sale s JOIN win w ON s.week_id = w.week_id
), e AS (
    SELECT DISTINCT r.account_id, r.week_id, r.rep_id, r.rep_name
    FROM rep_dashboard r JOIN win w ON r.week_id = w.week_id WHERE {ELIGIBLE_FILTER_SQL}
), a AS (SELECT DISTINCT account_id, rep_id, rep_name FROM account_rep
), t AS (SELECT DISTINCT account_id, rep_id, territory_name FROM territory_map)
SELECT s.unit_name, s.unit_id, s.region_id, s.account_id, s.cluster_id, s.cluster_key, s.account_type,
       upper(replace(s.customer_name, 'ß', 'SS')) AS customer_name,
       upper(replace(coalesce(e.rep_name, a.rep_name, s.rep_name, t.territory_name), 'ß', 'SS')) AS rep_name,
       upper(replace(s.manager, 'ß', 'SS')) AS manager, s.week_id, s.cases, s.pieces, s.loaded_at,
       upper(replace(coalesce(e.rep_id, a.rep_id, t.rep_id), 'ß', 'SS')) AS rep_id, s.period
FROM ws s
LEFT JOIN e ON s.account_id = e.account_id AND s.week_id = e.week_id
LEFT JOIN a ON s.account_id = a.account_id AND s.unit_id IN (2, 3)
LEFT JOIN t ON s.account_id = t.account_id AND s.unit_id IN (2, 3)
"""

LOOKUP_CURRENT_EMPLOYEE_SQL = """
WITH ids AS (SELECT DISTINCT upper(replace(rep_id, 'ß', 'SS')) AS rep_id FROM rep_dashboard WHERE rep_id IS NOT NULL),
emp AS (SELECT rep_id, employee_number FROM employee_version WHERE current_flag = 'Y' AND rep_id <> '')
SELECT ids.rep_id, emp.employee_number FROM ids LEFT JOIN emp ON ids.rep_id = emp.rep_id
"""

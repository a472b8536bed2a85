"""Declared schemas of the ten report inputs.

Each input is read under its schema: a missing column or a column that cannot
be cast to its declared type fails the read instead of silently producing
NULLs later in the report.
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 2)

CLUSTER_SALES = T.StructType([
    T.StructField("unit_name", T.StringType()),
    T.StructField("unit_id", T.IntegerType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("cluster_key", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("rep_name", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("week_id", T.IntegerType()),
    T.StructField("cases", QTY),
    T.StructField("pieces", QTY),
    T.StructField("loaded_at", T.TimestampType()),
])

REP_SALES = T.StructType([
    T.StructField("unit_name", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("week_id", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("site_id", T.IntegerType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("rep_name", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("job_code", T.StringType()),
    T.StructField("lookup_job_code", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("customer_code", T.StringType()),
    T.StructField("ship_to_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("quantity", QTY),
    T.StructField("loaded_at", T.TimestampType()),
])

ACCOUNT_REP = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("rep_name", T.StringType()),
])

TERRITORY = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("territory_name", T.StringType()),
])

ACCOUNT_CLUSTER = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("cluster_key", T.LongType()),
    T.StructField("cluster_id", T.StringType()),
])

EMPLOYEE = T.StructType([
    T.StructField("rep_id", T.StringType()),
    T.StructField("employee_number", T.StringType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("current_flag", T.StringType()),
])

SITE = T.StructType([
    T.StructField("site_id", T.IntegerType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("unit_id", T.IntegerType()),
])

JOB_CLASS = T.StructType([
    T.StructField("job_code", T.StringType()),
    T.StructField("role", T.StringType()),
])

FISCAL_DAY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("quarter_id", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month_id", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("week_id", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("week_of_month", T.IntegerType()),
    T.StructField("day_of_year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])

FISCAL_WEEK = T.StructType([
    T.StructField("week_id", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
])

# Table name -> declared schema, in the order the report lists its inputs.
SCHEMAS: dict[str, T.StructType] = {
    "cluster_week_sale": CLUSTER_SALES,
    "rep_dashboard": REP_SALES,
    "fiscal_day": FISCAL_DAY,
    "fiscal_week": FISCAL_WEEK,
    "account_rep": ACCOUNT_REP,
    "territory_map": TERRITORY,
    "job_code_class": JOB_CLASS,
    "account_cluster_map": ACCOUNT_CLUSTER,
    "site_detail": SITE,
    "employee_version": EMPLOYEE,
}

FACT_TABLES = ("cluster_week_sale", "rep_dashboard")
REFERENCE_TABLES = (
    "account_rep", "territory_map", "account_cluster_map", "employee_version",
    "site_detail", "job_code_class", "fiscal_day", "fiscal_week",
)

# Calendars and the column each must be unique on.
CALENDAR_KEYS = {"fiscal_day": "day", "fiscal_week": "week_id"}

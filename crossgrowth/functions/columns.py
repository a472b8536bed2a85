"""Column expressions shared by the report operators.

All are Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrowth import config as C


def col_volume(unit_id="unit_id", cases="cases", pieces="pieces") -> Column:
    """Volume in the unit's own measure: pieces for the piece unit, else cases."""
    return F.when(F.col(unit_id) == F.lit(C.PIECE_UNIT), F.col(pieces)).otherwise(F.col(cases))


def sum_if(cond: Column, value: Column) -> Column:
    """``sum(case when cond then value else 0 end)``.

    A group without a matching row sums to 0; NULL values are skipped, so the
    sum is NULL only when every row matches and has a NULL value.
    """
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def stripped_customer_name(ship_to_name="ship_to_name", customer_code="customer_code") -> Column:
    """Ship-to name without its ``'<code> - '`` prefix (not checked to be there)."""
    return F.substr(F.col(ship_to_name), F.length(F.col(customer_code)) + F.lit(4))


def starts_with_any(column="unit_name", initials=C.QUALIFYING_UNIT_INITIALS) -> Column:
    """True when the text starts with one of ``initials``.

    Equal to ``substring(text, 1, 1) IN (initials)`` for one-letter initials,
    but written as prefix tests, which Spark pushes into the Parquet reader
    so row groups without such a value are skipped.
    """
    col = F.col(column) if isinstance(column, str) else column
    cond = F.lit(False)
    for initial in initials:
        cond = cond | col.startswith(initial)
    return cond


def unit_id_from_name(unit_name="unit_name") -> Column:
    """Unit 2 for names starting with the case unit's initial, else unit 3."""
    return (F.when(F.substring(F.col(unit_name), 1, 1) == F.lit(C.CASE_UNIT_INITIAL), F.lit(C.CASE_UNIT))
            .otherwise(F.lit(C.PIECE_UNIT)))


def unit_label(unit_id="unit_id") -> Column:
    """Report label of a unit id: 'FP' for unit 2, 'B|N' for anything else."""
    return (F.when(F.col(unit_id) == F.lit(C.CASE_UNIT), F.lit(C.CASE_UNIT_LABEL))
            .otherwise(F.lit(C.PIECE_UNIT_LABEL)))


def list_parts(df: DataFrame, keys, lists: dict[str, str | Column], order_key: str = "account_id",
               maxima=(), sums: dict[str, Column] | None = None) -> DataFrame:
    """First half of grouping ``df`` by ``keys`` with ordered distinct lists: one row per group and value.

    A group's part 0 holds the ``maxima`` and ``sums``; part *i* holds a value
    of the *i*-th list with the smallest ``order_key`` at which it occurs.
    Rows are first reduced to those that differ in a listed value, and repeats
    are gone before any list is built, so a group costs as much as it has
    distinct values.  :func:`join_lists` makes the lists.
    """
    text = "string"
    values = {f"_v{number}": (F.col(value) if isinstance(value, str) else value).cast(text)
              for number, value in enumerate(lists.values(), 1)}
    distinct = (df.withColumns(values | {name: value for name, value in (sums or {}).items()})
                .groupBy(*keys, *values, F.col(order_key).alias("_order"))
                .agg(F.count("*").alias("_rows"), *[F.max(c).alias(c) for c in maxima],
                     *[F.sum(c).alias(c) for c in sums or {}]))
    parts = [F.struct(F.lit(0).alias("part"), F.lit(None).cast(text).alias("value"))]
    for number, value in enumerate(values, 1):
        parts.append(F.when(F.col(value).isNotNull(), F.struct(F.lit(number).alias("part"), F.col(value).alias("value"))))
    return (distinct.withColumn("_part", F.explode(F.array_compact(F.array(*parts))))
            .groupBy(*keys, F.col("_part.part").alias("_list"), F.col("_part.value").alias("_value"))
            .agg(F.min("_order").alias("_order"), *[F.max(c).alias(c) for c in maxima],
                 *[F.sum(F.when(F.col("_part.part") == 0, F.col(c))).alias(c) for c in sums or {}]))


def join_lists(parts: DataFrame, keys, lists, maxima=(), sums=(), sep: str = C.LIST_SEPARATOR) -> DataFrame:
    """Second half: each group's maxima, lists and sums from :func:`list_parts` rows.

    A list's values are ordered by their smallest order key (NULL keys last),
    ties by value, and joined with ``sep``; a list without values is NULL.
    Parts of several groups that now share their keys are merged.
    """
    def joined(number: int) -> Column:
        entry = F.struct(F.col("_order").isNull().alias("k_null"), F.col("_order").alias("k"), F.col("_value").alias("v"))
        found = F.sort_array(F.collect_list(F.when(F.col("_list") == number, entry)))
        values = F.array_distinct(F.transform(found, lambda e: e["v"]))
        return F.when(F.size(values) > 0, F.array_join(values, sep))

    return parts.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in maxima],
        *[joined(number).alias(name) for number, name in enumerate(lists, 1)],
        *[F.sum(c).alias(c) for c in sums])

"""Whose account it is: clusters of accounts without one, and the periods in which reps sold to an account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossgrowth.session import ensure_checkpoint_dir

#: Names match from this share of common parts.
SIMILARITY = 0.8
#: Characters of a part of a name.
PART = 3
#: Fiscal weeks without sales that do not end a period: a quarter.
GAP = 13


def _name(column: str) -> Column:
    return F.trim(F.regexp_replace(F.upper(column), r"[^\p{L}\p{Nd}]+", " "))


def _parts(name: str) -> Column:
    """The distinct parts of a name, or the name itself if it is shorter than one."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - (PART - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(F.col(name), i, F.lit(PART))))


def similar_names(left: DataFrame, right: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """All pairs of names of a region that share enough parts: ``region_id, left_name, right_name, similarity``.

    Parts are ordered from the rarest to the most frequent.  Two names that are
    similar enough share one of their first few parts, so only names that meet
    there, and are of fitting length, are compared in full.
    """
    names = left.select("region_id", "name").union(right.select("region_id", "name")).distinct()
    split = names.select("region_id", "name", _parts("name").alias("parts"))
    part = F.explode("parts").alias("part")
    frequency = split.select(part).groupBy("part").count()
    ordered = (split.select("region_id", "name", part).join(frequency, "part").groupBy("region_id", "name")
               .agg(F.sort_array(F.collect_list(F.struct("count", "part"))).alias("ranked"))
               .select("region_id", "name", F.col("ranked.part").alias("parts"), F.size("ranked").alias("size")))
    first = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1
    keyed = ordered.select("*", F.explode(F.slice("parts", F.lit(1), first.cast("int"))).alias("part"))

    def side(of: DataFrame, prefix: str) -> DataFrame:
        own = of.select("region_id", "name").distinct()
        return keyed.join(own, ["region_id", "name"], "left_semi").select(
            "region_id", "part", *[F.col(c).alias(prefix + c) for c in ("name", "parts", "size")])

    fits = (F.col("left_size") >= F.col("right_size") * similarity) & (F.col("right_size") >= F.col("left_size") * similarity)
    common = F.size(F.array_intersect("left_parts", "right_parts"))
    share = common / (F.col("left_size") + F.col("right_size") - common)
    return (side(left, "left_").join(side(right, "right_"), ["region_id", "part"]).filter(fits)
            .withColumn("similarity", share).filter(F.col("similarity") >= similarity)
            .select("region_id", "left_name", "right_name", "similarity").distinct())


def match_unclustered_accounts(sales: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The customer clusters that accounts without a cluster key most likely belong to.

    Names are compared within a region, regardless of case, punctuation and
    white space.  An account has a row for each cluster with its greatest
    similarity, or one without a cluster if no name is similar enough.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    # Sales repeat a name many times; the few names are read by several steps.
    named = (sales.select("account_id", "cluster_key", "region_id", "customer_name").distinct()
             .withColumn("name", _name("customer_name")).drop("customer_name").distinct().checkpoint())
    clustered = named.filter("cluster_key IS NOT NULL")
    accounts = named.join(clustered.select("account_id").distinct(), "account_id", "left_anti").drop("cluster_key")
    known = clustered.filter("name <> ''").select("region_id", "name", "cluster_key").distinct()
    pairs = similar_names(accounts.filter("name <> ''"), known, similarity)
    matches = (accounts.join(pairs.withColumnRenamed("left_name", "name"), ["region_id", "name"])
               .join(known.withColumnRenamed("name", "right_name"), ["region_id", "right_name"])
               .groupBy("account_id", "cluster_key").agg(F.max("similarity").alias("similarity")))
    best = matches.groupBy("account_id").agg(F.max("similarity").alias("similarity"))
    return (accounts.select("account_id").distinct()
            .join(matches.join(best, ["account_id", "similarity"], "left_semi"), "account_id", "left")
            .select("account_id", "cluster_key", "similarity"))


def rep_account_periods(rep_sales: DataFrame, weeks: DataFrame, gap: int = GAP) -> DataFrame:
    """Periods in which a rep sold to an account, and how many other reps sold to it meanwhile.

    A period goes on until no sale follows within ``gap`` fiscal weeks.  Sales
    are summed by week first, so a period costs as much as it has weeks.
    """
    # One task numbers the calendar's weeks, a few hundred.
    numbers = F.broadcast(weeks.select("week_id", F.row_number().over(Window.orderBy("week_id")).alias("number")))
    weekly = (rep_sales.filter(F.col("rep_id").isNotNull()).join(numbers, "week_id")
              .groupBy(F.upper("rep_id").alias("rep_id"), "account_id", "week_id", "number")
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")))
    own = Window.partitionBy("rep_id", "account_id").orderBy("number")
    starts = (F.col("number") - F.lag("number").over(own) > gap).cast("int")
    periods = (weekly.withColumn("starts", F.coalesce(starts, F.lit(0))).withColumn("period", F.sum("starts").over(own))
               .groupBy("rep_id", "account_id", "period")
               .agg(F.min("week_id").alias("first_week"), F.max("week_id").alias("last_week"),
                    F.count("*").alias("weeks"), F.sum("quantity").cast("decimal(28,2)").alias("quantity")))
    others = periods.select("account_id", F.col("rep_id").alias("other"), F.col("first_week").alias("other_first"),
                            F.col("last_week").alias("other_last"))
    meets = (F.col("other") != F.col("rep_id")) & (F.col("other_first") <= F.col("last_week")) \
        & (F.col("other_last") >= F.col("first_week"))
    overlaps = (periods.join(others, "account_id").filter(meets).groupBy("rep_id", "account_id", "first_week")
                .agg(F.countDistinct("other").alias("overlapping")))
    return (periods.join(overlaps, ["rep_id", "account_id", "first_week"], "left")
            .select("rep_id", "account_id", "first_week", "last_week", "weeks", "quantity",
                    F.coalesce("overlapping", F.lit(0)).cast("long").alias("overlapping_reps")))


MATCH_UNCLUSTERED_ACCOUNTS_SQL = r"""
WITH n AS (
    SELECT DISTINCT account_id, cluster_key, region_id,
           trim(regexp_replace(upper(replace(customer_name, 'ß', 'SS')), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name
    FROM cluster_week_sale
), p AS (
    SELECT *, list_distinct(CASE WHEN length(name) < 3 THEN [name]
                            ELSE list_transform(range(1, length(name) - 1), lambda i: substr(name, i, 3)) END) AS parts FROM n
), a AS (SELECT * FROM p WHERE account_id NOT IN (SELECT account_id FROM n WHERE cluster_key IS NOT NULL)
), m AS (
    SELECT a.account_id, k.cluster_key,
           max(len(list_intersect(a.parts, k.parts)) / len(list_distinct(a.parts || k.parts))) AS similarity
    FROM a JOIN p k ON k.cluster_key IS NOT NULL AND a.region_id = k.region_id AND a.name <> '' AND k.name <> ''
    GROUP BY ALL HAVING similarity >= 0.8
), b AS (SELECT * FROM m QUALIFY similarity = max(similarity) OVER (PARTITION BY account_id))
SELECT x.account_id, b.cluster_key, b.similarity FROM (SELECT DISTINCT account_id FROM a) x LEFT JOIN b USING (account_id)
"""

REP_ACCOUNT_PERIODS_SQL = """
WITH k AS (SELECT week_id, row_number() OVER (ORDER BY week_id) AS i FROM fiscal_week
), w AS (
    SELECT upper(replace(rep_id, 'ß', 'SS')) AS rep_id, account_id, week_id, i, coalesce(sum(quantity), 0) AS q
    FROM rep_dashboard JOIN k USING (week_id) WHERE rep_id IS NOT NULL GROUP BY ALL
), s AS (
    SELECT *, i - lag(i) OVER (PARTITION BY rep_id, account_id ORDER BY i) > 13 AS starts FROM w
), g AS (
    SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY rep_id, account_id ORDER BY i) AS period FROM s
), p AS (
    SELECT rep_id, account_id, min(week_id) AS first_week, max(week_id) AS last_week, count(*) AS weeks,
           CAST(sum(q) AS DECIMAL(28,2)) AS quantity
    FROM g GROUP BY rep_id, account_id, period
)
SELECT p.*, (SELECT count(DISTINCT o.rep_id) FROM p o WHERE o.account_id = p.account_id AND o.rep_id <> p.rep_id
             AND o.first_week <= p.last_week AND o.last_week >= p.first_week) AS overlapping_reps FROM p
"""

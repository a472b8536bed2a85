"""Alerts when a rep starts or stops qualifying, while dashboard rows arrive.

Each rep's running quantity of this and last year is kept as state.  After every
load of a rep's rows the rep qualifies if this year's quantity is above last
year's; a load that changes the answer gives one event.  Rows of one load share
its load stamp and are judged together, in the order of the stamps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crossgrowth import config as C
from crossgrowth.config import ReportConfig
from crossgrowth.functions.columns import starts_with_any
from crossgrowth.operators import fiscal as FI
from crossgrowth.plans import jobs
from crossgrowth.plans.maintenance import window_state
from crossgrowth.session import run_folder
from crossgrowth.sources.schemas import REP_SALES
from crossgrowth.sources.tables import table_path
from crossgrowth.streaming.jobs import _run, file_stream

#: Load stamps in microseconds and quantities in hundredths, as whole numbers.
_EVENT = "rep_id string, stamp long, change string, ty long, ly long"


def _judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds a rep's new rows to its state, load by load; one event for each change."""
    loads = pd.concat([b.groupby("stamp")[["ty", "ly"]].sum() for b in batches]).groupby(level=0).sum().sort_index()
    ty, ly = state.get if state.exists else (0, 0)
    events = []
    for stamp, more_ty, more_ly in loads.itertuples():
        before = ty > ly
        ty, ly = ty + int(more_ty), ly + int(more_ly)
        if (ty > ly) != before:
            events.append((key[0], stamp, "stop" if before else "start", ty, ly))
    state.update((ty, ly))
    yield pd.DataFrame(events, columns=[c.split()[0] for c in _EVENT.split(", ")])


def qualification_events(stream: DataFrame, window: FI.ComparisonWindow) -> DataFrame:
    """A stream of events from a stream of dashboard rows; rows without a rep id have no rep to alert."""
    eligible = stream.filter(F.col("job_code").isNotNull() & F.col("rep_id").isNotNull() & (F.col("role") == C.REP_ROLE)
                             & starts_with_any("unit_name", C.QUALIFYING_UNIT_INITIALS))
    hundredths = (F.coalesce("quantity", F.lit(0)) * 100).cast("long")
    amount = lambda period: F.when(F.col("period") == period, hundredths).otherwise(0).cast("long")
    return (FI.yoy_week_window(eligible, window, with_year=False)
            .select("rep_id", F.unix_micros("loaded_at").alias("stamp"), amount(FI.TY).alias("ty"), amount(FI.LY).alias("ly"))
            .groupBy("rep_id")
            .applyInPandasWithState(_judge, _EVENT, "ty long, ly long", "update", GroupStateTimeout.NoTimeout))


def events_table(spark: SparkSession, output: str) -> DataFrame:
    """All events so far: ``rep_id, loaded_at, change, ty, ly``."""
    try:
        events = spark.read.schema(_EVENT).parquet(output)
    except AnalysisException:  # no batch yet
        events = spark.createDataFrame([], _EVENT)
    return events.select("rep_id", F.timestamp_micros("stamp").alias("loaded_at"), "change",
                         *[(F.col(c).cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias(c) for c in ("ty", "ly")])


def streaming_qualification_alerts_job(spark: SparkSession, location: str, source: str | None = None,
                                       run: str | None = None, config: ReportConfig | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alerts over the dashboard feed until caught up; returns all events.

    Each comparison window has its own state under ``run``.
    """
    p = jobs.plan(spark, location, config)
    run = window_state(run or run_folder(spark, "qualification_alerts"), p.window)
    feed = file_stream(spark, REP_SALES, source or table_path(location, "rep_dashboard"), max_files_per_trigger)
    _run(qualification_events(feed, p.window), f"{run}/checkpoint", f"{run}/output")
    return events_table(spark, f"{run}/output")


STREAMING_QUALIFICATION_ALERTS_SQL = FI.WINDOW_CTES_SQL + """, s AS (
    SELECT rep_id, loaded_at, SUM(CASE WHEN period = 'TY' THEN quantity ELSE 0 END) AS ty,
           SUM(CASE WHEN period = 'LY' THEN quantity ELSE 0 END) AS ly
    FROM rep_dashboard r JOIN win w ON r.week_id = w.week_id
    WHERE job_code IS NOT NULL AND rep_id IS NOT NULL AND role = 'SC' AND substr(unit_name, 1, 1) IN ('B', 'F') GROUP BY ALL
), c AS (
    SELECT rep_id, loaded_at, SUM(coalesce(ty, 0)) OVER w AS ty, SUM(coalesce(ly, 0)) OVER w AS ly FROM s
    WINDOW w AS (PARTITION BY rep_id ORDER BY loaded_at)
), q AS (SELECT *, lag(ty > ly, 1, false) OVER (PARTITION BY rep_id ORDER BY loaded_at) AS did FROM c)
SELECT rep_id, loaded_at, CASE WHEN did THEN 'stop' ELSE 'start' END AS change, CAST(ty AS DECIMAL(28,2)) AS ty,
       CAST(ly AS DECIMAL(28,2)) AS ly
FROM q WHERE (ty > ly) <> did
"""

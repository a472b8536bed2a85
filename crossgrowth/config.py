"""Parameters of the year-over-year shared growth report.

Everything the report hard-codes as a business rule lives here so a caller can
change it without touching operator code.  The defaults are the report's
business rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Account types that count as local business and can earn report rows.
LOCAL_ACCOUNT_TYPES = ("TRS", "TRP", "LCC", "BID", "OTH")

# Role of a sales consultant, the only role whose sales qualify a rep.
REP_ROLE = "SC"

# First letters of the dashboard unit names whose rows qualify a rep.
QUALIFYING_UNIT_INITIALS = ("B", "F")

# Rep names that stand for no real person (compared after upper-casing).
PLACEHOLDER_REP_NAMES = ("SERVICE ACCOUNT", "")

# Dashboard unit names of the two reported units, as stored in the feed.
ROSTER_UNIT_NAMES = ("Fresh", "Butcher")

# Unit ids: 1 counts in totals only (cases), 2 is reported in cases,
# 3 is reported in pieces.
TOTALS_ONLY_UNIT = 1
CASE_UNIT = 2
PIECE_UNIT = 3
UNIT_IDS = (1, 2, 3)
REPORTED_UNITS = (2, 3)

# Report labels of the reported units: 2 is "FP", anything else "B|N".
CASE_UNIT_LABEL = "FP"
PIECE_UNIT_LABEL = "B|N"

# Dashboard unit names starting with this letter belong to unit 2, others to 3.
CASE_UNIT_INITIAL = "F"

# Naming-source tags: the sales rollup named the rep, or only the dashboard did.
SALES_SOURCE_TAG = "TTS"
DASHBOARD_SOURCE_TAG = "SC Dash."

# Separator of the ordered distinct lists.
LIST_SEPARATOR = " / "

# Default comparison weeks of the year: fiscal weeks 9 to 13.
DEFAULT_START_WEEK = 9
DEFAULT_END_WEEK = 13

# Employee rows that are current carry this flag.
CURRENT_EMPLOYEE_FLAG = "Y"


def yesterday() -> dt.date:
    """The report's own default as-of day."""
    return dt.date.today() - dt.timedelta(days=1)


@dataclass(frozen=True)
class ReportConfig:
    """All parameters of one report run.

    ``as_of`` is the day whose fiscal year is "this year"; ``None`` means
    yesterday.  ``start_week``/``end_week`` bound the comparison weeks; 0 as
    start means week 1 and 0 as end means the as-of day's own week.
    """

    as_of: dt.date | None = None
    start_week: int = DEFAULT_START_WEEK
    end_week: int = DEFAULT_END_WEEK
    local_account_types: tuple[str, ...] = LOCAL_ACCOUNT_TYPES
    rep_role: str = REP_ROLE
    qualifying_unit_initials: tuple[str, ...] = QUALIFYING_UNIT_INITIALS
    placeholder_rep_names: tuple[str, ...] = PLACEHOLDER_REP_NAMES
    roster_unit_names: tuple[str, ...] = ROSTER_UNIT_NAMES
    separator: str = LIST_SEPARATOR
    dedupe_rep_lookups: bool = True

    def resolved_as_of(self) -> dt.date:
        return self.as_of if self.as_of is not None else yesterday()

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


def as_date(value) -> dt.date | None:
    """Accept a date, an ISO string or None."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))

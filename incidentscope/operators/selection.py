"""Dashboard selections as column predicates.

A ``Selection`` holds a date range (``yyyy-MM-dd`` text, both ends
inclusive, compared as text), a state list, a gender list and an optional
race label. ``None`` means no filter for states, genders and race; an empty
list admits nothing. Values are passed as literals, never spliced into SQL.

Text bounds are turned into DATE literals on the driver when they are shaped
like ``yyyy-MM-dd`` (even when they name no real day, like ``2017-02-29``),
so the date filter pushes into a Parquet scan, and a year predicate prunes a
cleaned table stored partitioned by year. Other text falls back to an exact
text comparison.

The views of one selection do not share one filtered table: the race pie
ignores the race drill-down and the state counts ignore the gender filter.
``Filters`` exposes the four predicates (D, S, G, R) separately so each view
combines the ones it needs.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentscope.functions.dates import iso_text

_ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def is_iso_shaped(text: str) -> bool:
    return bool(_ISO.fullmatch(text))


def lower_bound_date(text: str) -> dt.date | None:
    """Earliest date whose ISO text is >= ``text`` (shaped like ``yyyy-MM-dd``); None if no date is."""
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    if y < 1:
        return dt.date(1, 1, 1)
    if m < 1:
        return dt.date(y, 1, 1)
    if m > 12 or (m == 12 and d > 31):
        return dt.date(y + 1, 1, 1) if y < 9999 else None
    if d < 1:
        return dt.date(y, m, 1)
    if d > calendar.monthrange(y, m)[1]:
        return dt.date(y, m + 1, 1)
    return dt.date(y, m, d)


def upper_bound_date(text: str) -> dt.date | None:
    """Latest date whose ISO text is <= ``text`` (shaped like ``yyyy-MM-dd``); None if no date is."""
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    if y < 1:
        return None
    if m < 1 or (m == 1 and d < 1):
        return dt.date(y - 1, 12, 31) if y > 1 else None
    if m > 12:
        return dt.date(y, 12, 31)
    if d < 1:
        return dt.date(y, m, 1) - dt.timedelta(days=1)
    return dt.date(y, m, min(d, calendar.monthrange(y, m)[1]))


def _date_at_least(text: str) -> Column:
    if not is_iso_shaped(text):
        return iso_text("date") >= F.lit(text)
    bound = lower_bound_date(text)
    if bound is None:
        return F.lit(False)
    return (F.col("date") >= F.lit(bound)) & (F.col("year") >= F.lit(bound.year))


def _date_at_most(text: str) -> Column:
    if not is_iso_shaped(text):
        return iso_text("date") <= F.lit(text)
    bound = upper_bound_date(text)
    if bound is None:
        return F.lit(False)
    return (F.col("date") <= F.lit(bound)) & (F.col("year") <= F.lit(bound.year))


def _member(column: str, values) -> Column | None:
    if values is None:
        return None
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(column).isin(values)


@dataclass(frozen=True)
class Selection:
    """One dashboard query: date range, states, genders, race drill-down and bar-chart grain."""

    start: str
    end: str
    states: tuple[str, ...] | None = None
    genders: tuple[str, ...] | None = ("M", "F")
    race: str | None = None
    grain: str = "year"

    def __post_init__(self):
        for name in ("states", "genders"):
            value = getattr(self, name)
            if value is not None and not isinstance(value, tuple):
                object.__setattr__(self, name, tuple(value))
        if self.grain not in ("year", "month", "day"):
            raise ValueError(f"grain must be year, month or day, not {self.grain!r}")

    def filters(self) -> Filters:
        return Filters(self)


class Filters:
    """The four predicates of a selection: date (D), state (S), gender (G), race (R)."""

    def __init__(self, sel: Selection):
        self.sel = sel

    @property
    def date(self) -> Column:
        return _date_at_least(self.sel.start) & _date_at_most(self.sel.end)

    @property
    def state(self) -> Column | None:
        return _member("state", self.sel.states)

    @property
    def gender(self) -> Column | None:
        return _member("gender", self.sel.genders)

    @property
    def race(self) -> Column | None:
        if self.sel.race is None:
            return None
        return F.col("race_full") == F.lit(self.sel.race)

    def combine(self, *names: str) -> Column:
        """Conjunction of the named predicates among ``date``, ``state``, ``gender``, ``race``."""
        result = F.lit(True)
        for name in names:
            cond = getattr(self, name)
            if cond is not None:
                result = result & cond
        return result

    @property
    def all(self) -> Column:
        return self.combine("date", "state", "gender", "race")


def selection_rows(incidents: DataFrame, sel: Selection) -> DataFrame:
    """Incidents passing all four filters."""
    return incidents.where(sel.filters().all).select("id", "received_at", "date", "state", "gender", "race_full")


def selection_bounds(incidents: DataFrame, sel: Selection) -> DataFrame:
    """Earliest and latest date among incidents passing all four filters; null when none does."""
    return incidents.where(sel.filters().all).agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )


def selection_is_empty(incidents: DataFrame, sel: Selection) -> DataFrame:
    """Whether no incident passes all four filters; stops at the first passing row."""
    return incidents.where(sel.filters().all).limit(1).agg(
        (F.count(F.lit(1)) == 0).alias("is_empty")
    )


def selection_max_state_count(incidents: DataFrame, sel: Selection) -> DataFrame:
    """Colour-scale top: the largest state count under D, S and R if the selection is non-empty, else the global one.

    One scan: per state, the whole-table count, the D-S-R count and the count
    passing all four filters, then one row over the (at most one per state) groups.
    """
    f = sel.filters()
    per_state = incidents.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(f.combine("date", "state", "race")).alias("n_dsr"),
        F.count_if(f.all).alias("n_pass"),
    )
    return per_state.agg(
        F.when(F.sum("n_pass") > 0, F.max("n_dsr")).otherwise(F.max("n_all")).alias("max_n")
    )

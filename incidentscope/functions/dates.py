"""Date expressions: strict parsing, month keys and labels, spans and text bounds.

Dates are stored as DATE. The dashboard compares dates as ``yyyy-MM-dd``
text, so range bounds arrive as text that need not be a real date
(``2017-02-29``). The bound helpers turn such text into the date range it
admits, which keeps the filter a plain DATE comparison that Parquet can push
down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text) -> Column:
    """DATE of text written exactly ``yyyy-MM-dd`` that names a real day, else null."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def iso_text(date) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def month_start(date) -> Column:
    return F.trunc(_col(date), "month")


def year_start(date) -> Column:
    return F.trunc(_col(date), "year")


def month_key(date) -> Column:
    """Year, a dash and the unpadded month, as in ``2015-1``."""
    date = _col(date)
    return F.format_string("%d-%d", F.year(date), F.month(date))


def month_label(date) -> Column:
    """English three-letter month, a comma, a space and the year, as in ``Jan, 2015``."""
    return F.date_format(_col(date), "MMM, yyyy")


def month_span(lo, hi) -> Column:
    """Calendar months from ``lo`` to ``hi``, ignoring the day of month."""
    lo, hi = _col(lo), _col(hi)
    return (F.year(hi) - F.year(lo)) * 12 + (F.month(hi) - F.month(lo))


def move_to_year(text, year) -> Column:
    """Date text moved to another year by text splicing: the year, then the text from its 5th character.

    The result may name no real day (``2017-02-29``); it stays text.
    """
    return F.concat(_col(year).cast("string"), F.substring(_col(text), 5, 1 << 30))


def _parts(text: Column):
    y = F.substring(text, 1, 4).cast("int")
    m = F.substring(text, 6, 2).cast("int")
    d = F.substring(text, 9, 2).cast("int")
    return y, m, d


def lower_date_bound(text) -> Column:
    """Earliest DATE whose ``yyyy-MM-dd`` text is >= ``text``.

    Defined for text shaped like ``yyyy-MM-dd`` (any digits); null otherwise.
    Day 0 maps to the 1st, a day past the month's end to the next month's 1st,
    month 0 to January and a month past 12 to the next January.
    """
    text = _col(text)
    y, m, d = _parts(text)
    first = F.make_date(y, F.when(m < 1, 1).when(m > 12, 1).otherwise(m), F.lit(1))
    first = F.when(m > 12, F.add_months(first, 12)).otherwise(first)
    in_month = m.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(first))
    bound = (
        F.when(~in_month, first)
        .when(d < 1, first)
        .when(d > days_in_month, F.add_months(first, 1))
        .otherwise(F.date_add(first, d - 1))
    )
    return F.when(text.rlike(ISO_DATE_PATTERN), bound)


def upper_date_bound(text) -> Column:
    """Latest DATE whose ``yyyy-MM-dd`` text is <= ``text``; null unless shaped like ``yyyy-MM-dd``."""
    text = _col(text)
    y, m, d = _parts(text)
    first = F.make_date(y, F.when(m.between(1, 12), m).otherwise(1), F.lit(1))
    last_of_year_before = F.date_sub(F.make_date(y, F.lit(1), F.lit(1)), 1)
    last_of_year = F.make_date(y, F.lit(12), F.lit(31))
    days_in_month = F.dayofmonth(F.last_day(first))
    bound = (
        F.when(m < 1, last_of_year_before)
        .when(m > 12, last_of_year)
        .when(d < 1, F.date_sub(first, 1))
        .when(d > days_in_month, F.last_day(first))
        .otherwise(F.date_add(first, d - 1))
    )
    return F.when(text.rlike(ISO_DATE_PATTERN), bound)


def leading_year(text) -> Column:
    """Integer of the first four characters when they are four digits, else null."""
    head = F.substring(_col(text), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))

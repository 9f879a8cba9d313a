"""Period labels as dates, so periods sort in time order rather than as text.

Three label forms occur, with month names in Indonesian or English and case
ignored; surrounding white space is ignored too:

* weekly ``Apr 2023 (II)``: week I to V of the month, dated at its first
  day, day ``7 * (week - 1) + 1``;
* monthly ``Agu 2023``: the first day of the month;
* daily ``05/08/2023``: day first, then month and year.

A label of any other shape, or naming a day that does not exist (such as
week V of a short February), has no period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import trim_ws

# Three-letter month names, Indonesian and English, to month numbers.
MONTH_NUMBERS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "mei": 5, "may": 5, "jun": 6,
    "jul": 7, "agu": 8, "aug": 8, "sep": 9, "okt": 10, "oct": 10, "nov": 11,
    "des": 12, "dec": 12,
}

# Roman week numerals of weekly labels.
WEEK_NUMERALS = {"I": 1, "II": 2, "III": 3, "IV": 4, "V": 5}

WEEKLY_PATTERN = r"^([A-Za-z]{3}) (\d{4}) \((I|II|III|IV|V)\)$"
MONTHLY_PATTERN = r"^([A-Za-z]{3}) (\d{4})$"
DAILY_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"

GRAIN_DAILY, GRAIN_WEEKLY, GRAIN_MONTHLY = 1, 2, 3


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%s-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_period(label: Column | str) -> Column:
    """The date a period label stands for, or null when it does not parse."""
    t = trim_ws(F.col(label) if isinstance(label, str) else label)
    months = _literal_map(MONTH_NUMBERS)
    weeks = _literal_map(WEEK_NUMERALS)

    w_month = F.try_element_at(months, F.lower(F.regexp_extract(t, WEEKLY_PATTERN, 1)))
    w_week = F.try_element_at(weeks, F.regexp_extract(t, WEEKLY_PATTERN, 3))
    weekly = _ymd(F.regexp_extract(t, WEEKLY_PATTERN, 2), w_month, (w_week - 1) * 7 + 1)

    m_month = F.try_element_at(months, F.lower(F.regexp_extract(t, MONTHLY_PATTERN, 1)))
    monthly = _ymd(F.regexp_extract(t, MONTHLY_PATTERN, 2), m_month, F.lit(1))

    daily = F.try_to_date(
        F.concat_ws("-", F.regexp_extract(t, DAILY_PATTERN, 3),
                    F.regexp_extract(t, DAILY_PATTERN, 2),
                    F.regexp_extract(t, DAILY_PATTERN, 1)),
        "yyyy-MM-dd")

    return (F.when(t.rlike(WEEKLY_PATTERN) & w_month.isNotNull(), weekly)
            .when(t.rlike(MONTHLY_PATTERN) & m_month.isNotNull(), monthly)
            .when(t.rlike(DAILY_PATTERN), daily))


def period_grain(label: Column | str, period: Column | str | None = None) -> Column:
    """Report grain of a label: 1 daily, 2 weekly, 3 monthly; null if it does not parse."""
    lab = F.col(label) if isinstance(label, str) else label
    t = trim_ws(lab)
    p = parse_period(lab) if period is None else (F.col(period) if isinstance(period, str) else period)
    return (F.when(p.isNull(), F.lit(None).cast("int"))
            .when(t.rlike(WEEKLY_PATTERN), F.lit(GRAIN_WEEKLY))
            .when(t.rlike(MONTHLY_PATTERN), F.lit(GRAIN_MONTHLY))
            .when(t.rlike(DAILY_PATTERN), F.lit(GRAIN_DAILY)))

"""Calendar bucket labels.

Labels follow the calendar conventions of the analysis:

* ``hour`` and ``day`` are labelled by their start;
* ``week`` runs Monday to Sunday and is labelled by its **Sunday**;
* ``month`` is labelled by its **last day**.

Spark's ``window()`` and ``date_trunc('week')`` label weeks by their Monday
start, so they are not used. Day, week and month labels are dates; the hour
label is a naive timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FREQUENCIES = ("hour", "day", "week", "month")
# Short frequency codes used in stored folder names.
FREQ_CODES = {"hour": "H", "day": "D", "week": "W", "month": "M"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_label(ts: Column | str) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``ts``."""
    return F.next_day(F.date_sub(F.to_date(_col(ts)), 1), "Sun")


def month_label(ts: Column | str) -> Column:
    return F.last_day(F.to_date(_col(ts)))


def hour_label(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def time_bucket(ts: Column | str, freq: str) -> Column:
    """Bucket label of ``ts`` for ``freq`` in hour, day, week or month."""
    if freq == "hour":
        return hour_label(ts)
    if freq == "day":
        return F.to_date(_col(ts))
    if freq == "week":
        return week_label(ts)
    if freq == "month":
        return month_label(ts)
    raise ValueError(f"unknown frequency {freq!r}; use one of {FREQUENCIES}")


def as_midnight(label: Column) -> Column:
    """A date label as a naive timestamp at midnight."""
    return label.cast("timestamp_ntz")


def weekday(ts: Column | str) -> Column:
    """Weekday number with Monday 0 and Sunday 6."""
    return F.weekday(_col(ts))


def bucket_step(freq: str) -> Column:
    """Spacing of consecutive labels, for building dense spines."""
    return {
        "hour": F.expr("INTERVAL 1 HOUR"),
        "day": F.expr("INTERVAL 1 DAY"),
        "week": F.expr("INTERVAL 7 DAY"),
        "month": F.expr("INTERVAL 1 MONTH"),
    }[freq]


def label_spine(first: Column, last: Column, freq: str) -> Column:
    """Array of every label from ``first`` to ``last`` (both labels of ``freq``).

    Months step over month starts and take the last day afterwards, because
    adding a month to a month end drifts (Jan 31 + 1 month is Feb 29).
    """
    if freq == "month":
        starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), bucket_step("month"))
        return F.transform(starts, lambda d: F.last_day(d))
    return F.sequence(first, last, bucket_step(freq))

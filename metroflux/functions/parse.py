"""Column expressions that read feed text into typed values.

Parsing never fails: unreadable text becomes NULL. Timestamps are assembled
from their numeric parts with ``try_make_timestamp_ntz``, so they are
naive wall-clock times that do not depend on the session time zone (no
daylight-saving shifts) and invalid calendar values (February 30, hour 25,
second 60) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, as used in the named-month layouts.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_WHOLE = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Text to double; padding, leading zeros and exponents are fine, anything else is NULL.

    The pattern guard rejects forms Java would accept (``1d``, ``NaN``, ``Infinity``).
    """
    t = trim_text(_col(c).cast("string"))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def to_whole_number(c: Column | str) -> Column:
    """Text to long: an optional sign and digits after trimming, else NULL."""
    t = trim_text(_col(c).cast("string"))
    return F.when(t.rlike(_WHOLE), t.try_cast("long"))


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _timestamp(text: Column, pattern: str, order: tuple[int, int, int, int, int, int]) -> Column:
    """Read a timestamp from regex groups (year, month, day, hour, minute, second)."""
    iso = "${}-${}-${} ${}:${}:${}".format(*order)
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, iso).try_cast("timestamp_ntz"))


_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_iso_timestamp(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss``; any other text or an impossible value is NULL."""
    return _timestamp(_col(c), _ISO, (1, 2, 3, 4, 5, 6))


_US_DATE_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"


def combine_date_time(date_text: Column | str, time_text: Column | str) -> Column:
    """``MM/dd/yyyy`` (one-digit month or day accepted) and ``HH:mm:ss`` read together."""
    joined = F.concat_ws(" ", _col(date_text), _col(time_text))
    return _timestamp(joined, _US_DATE_TIME, (3, 1, 2, 4, 5, 6))


_US24 = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\z"
_US12 = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])\z"
_NAMED = r"^(\d{4}) ([A-Za-z]{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])\z"


def parse_us_timestamp(c: Column | str) -> Column:
    """Month-first 24-hour ``M/d/yyyy H:mm:ss``, leading zeros optional."""
    return _timestamp(_col(c), _US24, (3, 1, 2, 4, 5, 6))


def _twelve_hour(hour: Column, marker: Column) -> Column:
    """Clock hour 1-12 with AM/PM to 0-23; other hours are invalid (NULL)."""
    pm = F.upper(marker) == "PM"
    return F.when((hour >= 1) & (hour <= 12), (hour % 12) + F.when(pm, 12).otherwise(0))


def _parse_us12(text: Column) -> Column:
    mo, d, y, h, mi, s = (_part(text, _US12, i) for i in range(1, 7))
    hour = _twelve_hour(h, F.regexp_extract(text, _US12, 7))
    return F.when(text.rlike(_US12) & (s < 60), F.try_make_timestamp_ntz(y, mo, d, hour, mi, s))


def _month_lookup(abbrev: Column) -> Column:
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(abbrev))
    return F.when(pos > 0, pos.cast("int"))


def _parse_named(text: Column) -> Column:
    y = _part(text, _NAMED, 1)
    mo = _month_lookup(F.regexp_extract(text, _NAMED, 2))
    d, h, mi, s = (_part(text, _NAMED, i) for i in (3, 4, 5, 6))
    hour = _twelve_hour(h, F.regexp_extract(text, _NAMED, 7))
    return F.when(text.rlike(_NAMED) & (s < 60), F.try_make_timestamp_ntz(y, mo, d, hour, mi, s))


# Layout names of link-speed reading times, in the order they are tried.
SPEED_LAYOUTS = ["us24", "us12", "named"]


def speed_time_layout(c: Column | str) -> Column:
    """Name of the first layout that reads the text, or ``none``."""
    t = _col(c)
    return (
        F.when(parse_us_timestamp(t).isNotNull(), F.lit("us24"))
        .when(_parse_us12(t).isNotNull(), F.lit("us12"))
        .when(_parse_named(t).isNotNull(), F.lit("named"))
        .otherwise(F.lit("none"))
    )


def parse_timestamp_any(c: Column | str) -> Column:
    """Reading time in any of the three historic layouts, tried in turn."""
    t = _col(c)
    return F.coalesce(parse_us_timestamp(t), _parse_us12(t), _parse_named(t))


_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_NAMED_DATE = r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def _date(y: Column, m: Column, d: Column, ok: Column) -> Column:
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def parse_us_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` (one-digit month or day accepted) to a date."""
    t = F.trim(_col(c))
    return _date(_part(t, _US_DATE, 3), _part(t, _US_DATE, 1), _part(t, _US_DATE, 2), t.rlike(_US_DATE))


def parse_named_date(c: Column | str) -> Column:
    """``MMM dd, yyyy`` with an English month abbreviation to a date."""
    t = F.trim(_col(c))
    m = _month_lookup(F.regexp_extract(t, _NAMED_DATE, 1))
    return _date(_part(t, _NAMED_DATE, 3), m, _part(t, _NAMED_DATE, 2), t.rlike(_NAMED_DATE))


def parse_iso_date(c: Column | str) -> Column:
    t = F.trim(_col(c))
    return _date(_part(t, _ISO_DATE, 1), _part(t, _ISO_DATE, 2), _part(t, _ISO_DATE, 3), t.rlike(_ISO_DATE))


def parse_date(c: Column | str, layouts: tuple[str, ...] = ("us", "named")) -> Column:
    """A date in the first of the given layouts (``us``, ``named``, ``iso``) that reads it."""
    readers = {"us": parse_us_date, "named": parse_named_date, "iso": parse_iso_date}
    return F.coalesce(*[readers[name](c) for name in layouts])


def parse_month_year(month_abbrev: Column | str, year: Column | str) -> Column:
    """Month abbreviation and year to the first day of that month."""
    m = _month_lookup(F.trim(_col(month_abbrev)))
    y = _col(year).cast("int")
    return _date(y, m, F.lit(1), m.isNotNull() & y.isNotNull())


def file_date(source_file: Column | str) -> Column:
    """The ``yyMMdd`` date embedded in a file name such as ``turnstile_160102.txt``."""
    pat = r"(\d{2})(\d{2})(\d{2})\.[A-Za-z]+$"
    s = _col(source_file)
    y = F.regexp_extract(s, pat, 1).cast("int") + 2000
    return _date(y, _part(s, pat, 2), _part(s, pat, 3), s.rlike(pat))


def file_month_iso(source_file: Column | str) -> Column:
    """First day of the ``yyyy-MM`` month in a name such as ``green_tripdata_2016-03.csv``."""
    pat = r"(\d{4})-(\d{2})\.[A-Za-z]+$"
    s = _col(source_file)
    return _date(_part(s, pat, 1), _part(s, pat, 2), F.lit(1), s.rlike(pat))


def file_month_compact(source_file: Column | str) -> Column:
    """First day of the ``MMyyyy`` month in a name such as ``032016.csv``."""
    pat = r"(\d{2})(\d{4})\.[A-Za-z]+$"
    s = _col(source_file)
    return _date(_part(s, pat, 2), _part(s, pat, 1), F.lit(1), s.rlike(pat))


def fleet_of(source_file: Column | str) -> Column:
    """``green`` or ``yellow`` from the trip file name prefix."""
    return F.regexp_extract(_col(source_file), r"^(green|yellow)_", 1)


def shift_days(c: Column | str, n: int) -> Column:
    return F.date_add(_col(c), n)


def midpoint(hi: Column | str, lo: Column | str) -> Column:
    return (_col(hi) + _col(lo)) / 2


def normalise_key(c: Column | str) -> Column:
    """Comparable station key: trimmed, upper-cased, ``/`` replaced by a space."""
    return F.translate(F.upper(trim_text(c)), "/", " ")


def trim_text(c: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")

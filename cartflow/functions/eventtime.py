"""Event-time rules: from the text a producer sends to a UTC instant and a partition date.

Accepted text, after trimming white space, is ``yyyy``, ``yyyy-[m]m`` or
``yyyy-[m]m-[d]d``, optionally followed by ``T`` or one space and
``[h]h:[m]m[:[s]s[.fraction]]``, then an optional zone: ``Z``, ``UTC``,
``+hh:mm``, ``-hh:mm``, ``+hhmm``, ``+hh`` or a region id such as
``Europe/Paris``. Missing date parts are 1, a missing time is midnight, text
without a zone is UTC and a fraction is truncated to microseconds.

Anything else is null, including impossible dates or times, digit-only epoch
numbers, slash dates and time-only text (which Spark's own cast would date
today, making a replay change its result).

The text is matched with one regular expression, split into its parts in one
more regex pass, rewritten into a canonical
``yyyy-MM-ddTHH:mm:ss.ffffff<zone>`` form and converted with Spark's cast,
which rejects impossible calendar values. The zone is always explicit, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction, 8 zone.
TIME_TEXT_PATTERN = (
    r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2}|[+-]\d{4}|[+-]\d{2}|[A-Za-z][A-Za-z0-9~/._+-]*)?$"
)

MICROS_PER_DAY = 86_400_000_000


def _parts(text: Column) -> Column:
    """The eight groups of an accepted text as an array, in one regex pass."""
    joined = F.regexp_replace(text, TIME_TEXT_PATTERN, "$1|$2|$3|$4|$5|$6|$7|$8")
    return F.split(joined, r"\|", -1)


def _group(parts: Column, idx: int) -> Column:
    g = F.element_at(parts, idx)
    return F.when(g != "", g)


def _pad(c: Column, default: str) -> Column:
    return F.lpad(F.coalesce(c, F.lit(default)), 2, "0")


def _zone(z: Column) -> Column:
    """Offsets as ``+hh:mm``; ``Z``, ``UTC`` and region ids pass unchanged."""
    return (
        F.when(z.isNull(), F.lit("Z"))
        .when(z.rlike(r"^[+-]\d{2}$"), F.concat(z, F.lit(":00")))
        .when(z.rlike(r"^[+-]\d{4}$"), F.concat(F.substring(z, 1, 3), F.lit(":"), F.substring(z, 4, 2)))
        .otherwise(z)
    )


def event_time_parts(text: Column) -> Column:
    """The parts of accepted event-time text as an 8-element array, null when not accepted.

    Computing this as its own column before :func:`event_time_from_parts`
    keeps the generated code of each projection small.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(TIME_TEXT_PATTERN), _parts(t))


def event_time_from_parts(p: Column) -> Column:
    """UTC instant from the parts given by :func:`event_time_parts`."""
    frac = _group(p, 7)
    canonical = F.concat(
        _group(p, 1), F.lit("-"), _pad(_group(p, 2), "1"), F.lit("-"), _pad(_group(p, 3), "1"),
        F.lit("T"), _pad(_group(p, 4), "0"), F.lit(":"), _pad(_group(p, 5), "0"), F.lit(":"),
        _pad(_group(p, 6), "0"), F.lit("."), F.rpad(F.coalesce(F.substring(frac, 1, 6), F.lit("")), 6, "0"),
        _zone(_group(p, 8)),
    )
    return F.try_to_timestamp(canonical)


def event_time(text: Column) -> Column:
    """UTC instant (TIMESTAMP) of event-time text, or null when it is not accepted."""
    return event_time_from_parts(event_time_parts(text))


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` text of the UTC calendar date of ``ts``; independent of the session zone."""
    micros = F.unix_micros(ts)
    # Whole numbers only: as doubles, times near midnight of far years would round up a day.
    days = F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")

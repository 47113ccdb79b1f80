"""Publication dates: feed date parsing and Monday-to-Sunday weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations of RFC 822 dates, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Named RFC 822 zones and their offsets from UTC in minutes.
ZONE_OFFSETS = {
    "GMT": 0, "UT": 0, "UTC": 0, "Z": 0,
    "EST": -300, "EDT": -240, "CST": -360, "CDT": -300,
    "MST": -420, "MDT": -360, "PST": -480, "PDT": -420,
}

_RFC822 = (r"^(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
           r"(\d{2}):(\d{2})(?::(\d{2}))?\s+([A-Za-z]{1,3}|[+-]\d{4})$")
_ISO8601 = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})$"


def _month_number(abbr: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, name in enumerate(MONTHS, start=1):
        expr = F.when(F.lower(abbr) == name, F.lit(i)).otherwise(expr)
    return expr


def _zone_minutes(zone: Column) -> Column:
    upper = F.upper(zone)
    named = F.lit(None).cast("int")
    for name, minutes in ZONE_OFFSETS.items():
        named = F.when(upper == name, F.lit(minutes)).otherwise(named)
    numeric = F.when(
        zone.rlike(r"^[+-]\d{4}$"),
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int")),
    )
    return F.coalesce(numeric, named)


def _at_offset(y, mo, d, h, mi, s, offset_minutes) -> Column:
    local = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    return F.timestamp_seconds(F.unix_seconds(local) - offset_minutes.cast("long") * 60)


def _fields(t: Column, pattern: str, groups: int) -> Column:
    """The pattern's capture groups as an array (one regex pass), NULL on no match."""
    joined = F.regexp_replace(t, pattern, "|".join(f"${i}" for i in range(1, groups + 1)))
    return F.when(t.rlike(pattern), F.split(joined, r"\|"))


def _from_parts(r: Column, i: Column) -> Column:
    rfc_sec = F.when(r[5] == "", F.lit(0)).otherwise(r[5].cast("int"))
    rfc_ts = _at_offset(r[2].cast("int"), _month_number(r[1]), r[0].cast("int"),
                        r[3].cast("int"), r[4].cast("int"), rfc_sec, _zone_minutes(r[6]))
    iso_zone = i[6]
    iso_minutes = F.when(iso_zone == "Z", F.lit(0)).otherwise(
        F.when(F.substring(iso_zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(iso_zone, 2, 2).cast("int") * 60 + F.substring(iso_zone, 5, 2).cast("int")))
    iso_ts = _at_offset(i[0].cast("int"), i[1].cast("int"), i[2].cast("int"),
                        i[3].cast("int"), i[4].cast("int"), i[5].cast("int"), iso_minutes)
    return F.coalesce(rfc_ts, iso_ts)


def parse_pub_date(text: Column) -> Column:
    """Parse an RFC 822 or ISO 8601 date string to a UTC timestamp.

    RFC 822: optional weekday, 1- or 2-digit day, English month abbreviation,
    ``HH:mm[:ss]`` and a zone (GMT, UT, UTC, Z, +hhmm/-hhmm or a US zone name).
    ISO 8601: ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or ``+hh:mm``/``-hh:mm``.
    Anything else, the empty string included, gives NULL.  On a DataFrame
    prefer ``with_pub_date``, which evaluates each pattern once per row.
    """
    t = F.trim(text)
    return _from_parts(_fields(t, _RFC822, 7), _fields(t, _ISO8601, 7))


def with_pub_date(df: DataFrame, text_col: str, out_col: str = "published_date") -> DataFrame:
    """``df`` with ``out_col`` parsed from ``text_col`` like ``parse_pub_date``.

    The pattern groups are computed in their own projection, so each regular
    expression runs once per row however often the parts are used.
    """
    t = F.trim(F.col(text_col))
    parts = df.withColumn("_rfc_parts", _fields(t, _RFC822, 7)).withColumn("_iso_parts", _fields(t, _ISO8601, 7))
    return (parts.withColumn(out_col, _from_parts(F.col("_rfc_parts"), F.col("_iso_parts")))
            .drop("_rfc_parts", "_iso_parts"))


def week_start(ts: Column) -> Column:
    """Monday of the UTC date of ``ts``, whatever the session's time zone."""
    day = F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday


def week_end(start: Column) -> Column:
    """Sunday of the week that starts on ``start``."""
    return F.date_add(start, 6)


def in_legacy_week(ts: Column) -> Column:
    """True unless ``ts`` is after Sunday 00:00 of its week.

    Older runs selected a week with ``published_date <= Sunday`` where Sunday
    was a date, so anything later on Sunday fell outside every week.
    """
    sunday = F.unix_date(F.date_add(week_start(ts), 6)).cast("long")
    return F.unix_micros(ts) <= sunday * 86_400_000_000

"""Time helpers that do not depend on the session time zone.

Days and hours are always UTC, computed from epoch arithmetic.
"""

from pyspark.sql import Column, functions as F

from postflow.functions.payload import string_value

_MAX_MILLIS = 9223372036854775  # largest epoch ms a microsecond timestamp holds


def post_time_from_ms(timestamp_ms: Column) -> Column:
    """Post time from the ``timestamp_ms`` field read as a string.

    The field counts when it is a JSON integer (read as its digits) or a string
    of 1 to 19 digits; anything else gives null.
    """
    ms = F.when(timestamp_ms.rlike(r"^[0-9]{1,19}$"), timestamp_ms.try_cast("long"))
    return F.when(ms <= _MAX_MILLIS, F.timestamp_millis(ms))


def post_time(timestamp_ms: Column) -> Column:
    """Post time from the ``timestamp_ms`` field read as VARIANT: a JSON
    integer, which may be negative, or a string of 1 to 19 digits."""
    ms = F.when(F.schema_of_variant(timestamp_ms) == "BIGINT", timestamp_ms.cast("long"))
    return F.coalesce(F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(ms)),
                      post_time_from_ms(string_value(timestamp_ms)))


def delivered_post_time(timestamp_ms: Column, value: Column) -> Column:
    """``post_time`` for a record whose ``timestamp_ms`` was read as a string.
    A number below 0 counts and a string with one doesn't; ``value``, the
    payload, is read again only to tell these apart."""
    again = F.from_json(value.cast("string"), "timestamp_ms VARIANT")["timestamp_ms"]
    return F.coalesce(post_time_from_ms(timestamp_ms), F.when(timestamp_ms.rlike("^-[0-9]+$"), post_time(again)))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch."""
    ms = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(ms - F.pmod(ms, F.lit(step)))


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

"""Time conversions and calendar features. The session time zone is UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, functions as F


def utc(text: str) -> datetime:
    """A UTC instant from ``YYYY-MM-DD[ HH:MM[:SS]]`` text, for job parameters."""
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a UTC time: {text!r}")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_seconds(c: str | Column) -> Column:
    return F.timestamp_seconds(col_of(c))


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.unix_seconds(col_of(c))


def calendar_features(epoch: str | Column) -> dict[str, Column]:
    """UTC hour of day and a Saturday-or-Sunday flag from epoch seconds."""
    ts = from_epoch_seconds(epoch)
    return {
        "hour_of_day": F.hour(ts).cast("int"),
        "is_weekend": F.weekday(ts) >= 5,
    }


def hour_end(ts: str | Column) -> Column:
    """End of the UTC clock hour holding ``ts``: an event at 11:00:00 maps to 12:00:00."""
    return F.date_trunc("hour", col_of(ts)) + F.expr("INTERVAL 1 HOUR")


def minute_floor(ts: str | Column) -> Column:
    return F.date_trunc("minute", col_of(ts))


def day_of(ts: str | Column) -> Column:
    """UTC date of an instant."""
    return F.to_date(col_of(ts))


def midnight(d: str | Column) -> Column:
    """The instant at 00:00 UTC of a date."""
    return col_of(d).cast("timestamp")


def iso_instant_text(ts: str | Column) -> Column:
    """ISO-8601 UTC text ending in ``Z`` with 0, 3 or 6 fraction digits, as needed."""
    c = col_of(ts)
    micros = F.unix_micros(c) % 1_000_000
    return (
        F.when(micros == 0, F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
        .when(micros % 1000 == 0, F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
        .otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    )


# ISO-8601 date-time with a 'T', optional fraction and a Z or +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_instant(text: str | Column) -> Column:
    """The instant of strict ISO-8601 text, or null when the text is not one.

    Offsets beyond +-18:00 and impossible dates or times give null.
    """
    t = col_of(text)
    offset_hours = F.regexp_extract(t, r"([+-])(\d{2}):(\d{2})\z", 2)
    offset_ok = (offset_hours == "") | (offset_hours.cast("int") <= 18)
    return F.when(t.rlike(ISO_INSTANT_PATTERN) & offset_ok, t.try_cast("timestamp"))

"""Event-time helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def timestamp_to_millis(col: Column | str) -> Column:
    """Timestamp to epoch milliseconds (finer digits truncated)."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def decimal_seconds_to_millis(text: Column) -> Column:
    """Epoch seconds given as decimal text, times 1000 exactly, truncated to whole ms.

    The text goes through a wide decimal, never a double, so no digit is lost.
    """
    return (F.floor(text.try_cast("decimal(30,18)"), F.lit(3)) * F.lit(1000)).cast("bigint")


def iso_to_millis(text: Column) -> Column:
    """ISO-8601 date and time to epoch milliseconds; without an offset it is UTC, and anything else is null."""
    full = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
    offset = r"(Z|[+-]\d{2}:?\d{2})$"
    stamped = F.when(text.rlike(full + offset), text).when(text.rlike(full + "$"), F.concat(text, F.lit("Z")))
    return F.unix_millis(stamped.try_cast("timestamp"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` (a minute, an hour) holding ``ts``.

    Computed on epoch microseconds, so the session's time zone plays no part.
    """
    micros = seconds * 1_000_000
    t = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(t - F.pmod(t, F.lit(micros)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, whatever the session's time zone."""
    t = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(t / F.lit(86_400_000_000)).cast("int"))


def iso_text(ts: Column) -> Column:
    """Naive ISO text of a timestamp in UTC, with microseconds unless they are zero.

    The instant is first turned into UTC wall-clock time, so the text does
    not depend on the session's time zone.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    return F.when(micros == 0, whole).otherwise(F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def flatten_window(window_col: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` from a ``window`` struct column."""
    return [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]


_UNIT_SECONDS = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def interval_micros(text: str) -> int:
    """Microseconds in a duration such as ``"30 seconds"`` or ``"1 hour"``."""
    amount, unit = text.split()
    return int(round(float(amount) * _UNIT_SECONDS[unit.lower().rstrip("s")] * 1_000_000))


def window_spans(event_time: Column, duration: str, slide: str | None, label: str) -> Column:
    """Every epoch-aligned window ``[start, end)`` of one setting holding ``event_time``.

    An array of ``struct(label, start, end)`` in epoch microseconds, the same
    windows as Spark's ``window(event_time, duration, slide)``.
    """
    d_us = interval_micros(duration)
    s_us = interval_micros(slide or duration)
    t = F.unix_micros(event_time)
    last = t - F.pmod(t, F.lit(s_us))
    count = -(-d_us // s_us)
    spans = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")),
                        lambda k: F.struct(F.lit(label).alias("label"), (last - k * s_us).alias("start"),
                                           (last - k * s_us + d_us).alias("end")))
    return F.filter(spans, lambda w: t < w["end"])

"""Column expressions used across the jobs.

Every helper returns a JVM-side Spark expression, so the plans stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitflow import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: str | Column) -> Column:
    """True when the value has at least one non-white-space character.

    Null gives false, so the result can be used directly as a filter.
    """
    return F.coalesce(col(c).rlike(r"\S"), F.lit(False))


def text_or(c: str | Column, fallback: str | Column) -> Column:
    """The value when it has text, else the fallback (blank counts as missing)."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.when(has_text(c), col(c)).otherwise(fb)


def normalize_mode(c: str | Column) -> Column:
    """'ALO' when the value equals ALO ignoring letter case (untrimmed), else 'EOS'."""
    return F.when(F.upper(col(c)) == F.lit(config.ALO), F.lit(config.ALO)).otherwise(
        F.lit(config.EOS)
    )


def event_time(
    event_col: str | Column = "event_time_ms",
    fallback_col: str | Column = "processing_time_ms",
) -> Column:
    """Event time of a request, falling back to its arrival time when missing."""
    return F.coalesce(col(event_col), col(fallback_col))


def window_start(et: str | Column, width_ms: int = config.WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``et``."""
    return col(et) - F.pmod(col(et), F.lit(width_ms))


def event_lag(proc: str | Column, et: str | Column) -> Column:
    """Milliseconds between event time and arrival, never negative."""
    return F.greatest(F.lit(0), col(proc) - col(et))


def round2(c: str | Column) -> Column:
    """Round a double half up to two decimals."""
    return F.round(col(c), 2)


def avg_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.avg(col(c)), F.lit(0.0))


def percentile_or_zero(c: str | Column, q: float) -> Column:
    """Exact percentile by linear interpolation at rank (n-1)*q; 0 for no rows."""
    return F.coalesce(F.percentile(col(c), F.lit(q)), F.lit(0.0))


def java_string_hash(c: str | Column) -> Column:
    """32-bit signed ``h = 31*h + unit`` over the UTF-16 code units of a string.

    The string is encoded as UTF-16BE, so characters outside the Basic
    Multilingual Plane contribute their two surrogate units like the JVM's
    ``String.hashCode``. The fold runs on longs masked to 32 bits and is
    converted to a signed int at the end.
    """
    hexed = F.hex(F.encode(col(c), "UTF-16BE"))
    n_units = F.length(hexed) / 4
    units = F.transform(
        F.sequence(F.lit(0), (n_units - 1).cast("int")),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"),
    )
    folded = F.aggregate(
        F.when(n_units > 0, units).otherwise(F.array().cast("array<long>")),
        F.lit(0).cast("long"),
        lambda h, u: (h * 31 + u) % F.lit(4294967296),
    )
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int")


def short_id(c: str | Column, n: int = 8) -> Column:
    """First ``n`` characters followed by '...', or '-' for an empty or null id."""
    return F.when(
        F.coalesce(F.length(col(c)), F.lit(0)) > 0,
        F.concat(F.substring(col(c), 1, n), F.lit("...")),
    ).otherwise(F.lit("-"))


def transaction_id(seq: str | Column = "seq") -> Column:
    """Transaction id of the request ``seq``: the same on every rerun.

    Shorter numbers are padded to 12 digits; longer ones stay whole.
    """
    number = col(seq).cast("string")
    return F.concat(F.lit("TXN-"), F.when(F.length(number) > 12, number).otherwise(F.lpad(number, 12, "0")))


def clock_text(ms: str | Column) -> Column:
    """Epoch milliseconds as HH:mm:ss in UTC, independent of the session time zone."""
    secs = F.floor(col(ms) / 1000)
    day_secs = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d",
        (day_secs / 3600).cast("int"),
        F.pmod((day_secs / 60).cast("int"), F.lit(60)),
        F.pmod(day_secs, F.lit(60)).cast("int"),
    )


def clamp(c: str | Column, default, low, high) -> Column:
    """``max(low, min(coalesce(c, default), high))``."""
    return F.greatest(F.lit(low), F.least(F.coalesce(col(c), F.lit(default)), F.lit(high)))

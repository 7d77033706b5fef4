"""Column expressions used across the package.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.json import (
    body_error,
    has_path,
    parse_body,
)

__all__ = [
    "asset_root",
    "body_error",
    "decode_side",
    "endpoint_url",
    "from_epoch_ms",
    "has_path",
    "nan_to_null",
    "parse_body",
    "to_day",
    "to_units",
    "to_utc",
    "utc_day",
    "utc_midnight",
    "utc_month",
    "value_times_price",
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_side(side: Column | str) -> Column:
    """Raw order side to text: 1 is 'buy', anything else, NULL included, 'sell'."""
    s = _c(side)
    return F.when(s.isNotNull() & (s == 1), F.lit("buy")).otherwise(F.lit("sell"))


def to_units(atoms: Column | str, factor: Column | str) -> Column:
    """Atoms divided by a conversion factor in double precision.

    A zero or NULL factor gives NULL instead of failing under ANSI mode.
    """
    return F.try_divide(_c(atoms).cast("double"), _c(factor).cast("double"))


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping millisecond precision.

    Stamps outside the years 1 to 9999, such as nanoseconds, give NULL.
    """
    return F.when(is_epoch_ms(ms), F.timestamp_millis(_c(ms)))


def is_epoch_ms(ms: Column | str) -> Column:
    """True for milliseconds that lie in the years 1 to 9999."""
    return _c(ms).between(-62_135_596_800_000, 253_402_300_799_999)


def to_utc(text: Column | str) -> Column:
    """Parse timestamp text; naive text is read as UTC, zoned text moved to UTC.

    No pattern is given, so fractional seconds and ISO 8601 offsets are
    accepted; text that does not parse gives NULL. The caller's session must
    run in UTC for naive text (see ``marketlake.session.use_utc``).
    """
    return F.try_to_timestamp(_c(text))


_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_midnight(ts: Column | str) -> Column:
    """The UTC midnight that starts the day of a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)))


def to_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp as 'YYYY-MM-DD' text."""
    return F.date_format(utc_day(ts), "yyyy-MM-dd")


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month of a timestamp as 'YYYY-MM' text (candle partitions)."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def asset_root(symbol: Column | str) -> Column:
    """Symbol up to its first literal '.', so 'usdc.eth' is priced as 'usdc'."""
    return F.substring_index(_c(symbol), ".", 1)


def nan_to_null(value: Column | str) -> Column:
    """Missing prices may arrive as NaN; Spark sums would propagate them."""
    v = _c(value)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def value_times_price(value: Column | str, price: Column | str) -> Column:
    """A value in units times a USD price; NULL when either is NULL."""
    return _c(value) * _c(price)


def endpoint_url(exchange: Column | str, endpoint: str, *path: Column | str) -> Column:
    """Request URL of an exchange endpoint: 'https://<host>/api/<endpoint>[/<path>...]'.

    ``path`` pieces are columns (or column names) such as base, quote and the
    candle period, joined with '/' exactly as written.
    """
    parts = [F.lit("https://"), _c(exchange), F.lit(f"/api/{endpoint}")]
    for piece in path:
        parts += [F.lit("/"), _c(piece)]
    return F.concat(*parts)

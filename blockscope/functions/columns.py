"""Column expressions used by every job.  All are built-in Spark SQL functions, so they stay inside
whole-stage code generation; none calls Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probe times are written as 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to six digits, no zone.
PROBE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# A duration the probes write: a plain or exponent decimal number followed by exactly one 's'.
SECONDS_PATTERN = r"^(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?s$"
# Bare identifier widths in hex digits: transaction and block hashes, contract addresses, node ids.
HASH_PATTERN = r"^[0-9a-fA-F]{64}$"
ADDRESS_PATTERN = r"^[0-9a-fA-F]{40}$"
NODE_ID_PATTERN = r"^[0-9a-fA-F]{128}$"

ZERO_ADDRESS = "0x" + "0" * 40


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Probe time text to TIMESTAMP_NTZ; any other text (or an impossible date) gives NULL."""
    c = col(c)
    return F.when(c.rlike(PROBE_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def seconds(c: str | Column) -> Column:
    """Duration text such as '0.0012s' to seconds: one trailing 's' removed, the rest read as a double.
    '12ms', empty text and NULL give NULL."""
    return F.regexp_replace(col(c), "s$", "").try_cast("double")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end`` (exact, as a long)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed seconds from ``start`` to ``end``, exact to the microsecond."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def prefix_hex(c: str | Column) -> Column:
    """Bare probe hex to the ledger form: lower case with '0x'.  NULL stays NULL."""
    return F.concat(F.lit("0x"), F.lower(col(c)))


def norm_hex(c: str | Column) -> Column:
    """Any hex text, with or without '0x', to lower case with '0x'.  NULL stays NULL."""
    return F.concat(F.lit("0x"), F.regexp_replace(F.lower(F.trim(col(c))), "^0x", ""))


def bare_hex(c: str | Column) -> Column:
    """Any hex text to lower case without '0x'."""
    return F.regexp_replace(F.lower(F.trim(col(c))), "^0x", "")


def short_id(c: str | Column) -> Column:
    """Display form of a hash or id: '0x', its first 8 lower-case characters, then '...'."""
    return F.concat(F.lit("0x"), F.substring(F.lower(col(c)), 1, 8), F.lit("..."))


def hex_to_long(c: str | Column) -> Column:
    """'0x'-prefixed (or bare) hex quantity to a signed 64-bit integer.

    Values that are not hex, or do not fit a signed long, give NULL instead of failing the job
    (``conv`` raises on overflow under ANSI mode, so the width is checked first)."""
    raw = bare_hex(c)
    digits = F.regexp_replace(raw, "^0+", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    fits = (F.length(digits) < 16) | ((F.length(digits) == 16) & (F.substring(digits, 1, 1) <= F.lit("7")))
    return F.when(raw.rlike("^[0-9a-f]+$") & fits, F.conv(digits, 16, 10).cast("long"))


def long_to_hex(c: str | Column) -> Column:
    """Integer to '0x' lower-case hex, as the ledger writes quantities."""
    return F.concat(F.lit("0x"), F.lower(F.hex(col(c))))


def safe_rate(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is zero or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def strip_retries(d: str | Column, timeout: float = 3.0) -> Column:
    """Remove whole retransmission timeouts: floored modulo, in [0, timeout) also for negative values."""
    return F.pmod(col(d), F.lit(float(timeout)))


def source_label(c: str | Column) -> Column:
    """Pool source code to its name: 1 is 'local', 2 is 'rpc', other codes keep their decimal text."""
    c = col(c)
    return F.when(c == 1, F.lit("local")).when(c == 2, F.lit("rpc")).otherwise(c.cast("string"))


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    return F.round(col(c), digits)

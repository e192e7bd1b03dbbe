"""Column expressions used across jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A transfer time is "YYYY-MM-DD", a space or "T", "HH:MM:SS", optionally a fraction.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def named(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_event_time(text: Column) -> Column:
    """Parse transfer time text to ``timestamp_ntz``; anything else becomes NULL.

    The text must match ``TIME_PATTERN`` and name a real calendar time (so
    2024-02-30 or 25:00:00 give NULL). Fractions keep microsecond precision.
    """
    # The cast takes a space or "T" between day and time.
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def start_of(day: dt.date) -> Column:
    """00:00 of a day as a time without zone. A Python datetime would first pass through the machine's zone."""
    return F.lit(day).cast("timestamp_ntz")


def trimmed(text: Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that counts and averages skip it like a missing value."""
    return F.when(~F.isnan(c), c)


def finite_or_zero(c: Column) -> Column:
    """NULL, NaN and infinities become 0."""
    # NaN counts as larger than infinity.
    return F.when(F.abs(c) < F.lit(float("inf")), c).otherwise(F.lit(0.0))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0 or the result is not finite."""
    return finite_or_zero(F.try_divide(num.cast("double"), den.cast("double")))


def whole_days_to(ts: Column, day: dt.date | Column) -> Column:
    """Whole days elapsed from ``ts`` to 00:00 of ``day``, rounded down, at least 0; NULL without a time."""
    end = start_of(day) if isinstance(day, dt.date) else day.cast("timestamp_ntz")
    # greatest() skips NULL, so a missing time is kept NULL explicitly.
    return F.when(ts.isNotNull(), F.greatest(F.timestamp_diff("DAY", ts, end), F.lit(0))).cast("bigint")


def slug(text: Column) -> Column:
    """Column-safe name: lower-cased, non letters/digits to ``_``, outer ``_`` removed."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "_"), F.lit("_"))


# Zelen and Severo's polynomial for the normal tail (Abramowitz and Stegun 26.2.17),
# absolute error below 7.5e-8: p, then b1..b5.
_TAIL_P = 0.2316419
_TAIL_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def normal_pdf(z: Column) -> Column:
    return F.lit(_INV_SQRT_2PI) * F.exp(-0.5 * z * z)


def _tail_poly(z_abs: Column) -> Column:
    t = 1.0 / (1.0 + _TAIL_P * z_abs)
    acc = F.lit(_TAIL_B[-1])
    for b in reversed(_TAIL_B[:-1]):
        acc = acc * t + F.lit(b)
    return acc * t


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function Phi(z)."""
    q = normal_pdf(F.abs(z)) * _tail_poly(F.abs(z))
    return F.when(z >= 0, 1.0 - q).otherwise(q)


def log_normal_sf(z: Column) -> Column:
    """ln(1 - Phi(z)) without cancellation or underflow for large ``z``."""
    za = F.abs(z)
    log_upper = -0.5 * z * z + F.lit(math.log(_INV_SQRT_2PI)) + F.log(_tail_poly(za))
    lower_tail = normal_pdf(za) * _tail_poly(za)
    return F.when(z >= 0, log_upper).otherwise(F.log1p(-lower_tail))


def seeded_digest(seed: int, key: Column) -> Column:
    """Lower-case hex MD5 of ``"{seed}:{key}"``: a reproducible pseudo-random order key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def unit_uniform(seed: int, *parts: Column) -> Column:
    """A number in (0, 1) derived from an MD5 digest of ``seed`` and ``parts``."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    head = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (head + 0.5) / float(16**13)

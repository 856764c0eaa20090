"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe import presets


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number, so ``NaN > 10`` is true."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip to [lo, hi] keeping NULL as NULL (``least``/``greatest`` skip NULLs)."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(c.isNotNull(), out)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both sides are present; NULL when a side is constant.

    ``corr`` raises on a constant column under ANSI mode, so the ratio is taken
    with ``try_divide`` on population moments of the paired rows.
    """
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    denom = F.stddev_pop(xs) * F.stddev_pop(ys)
    r = F.try_divide(F.covar_pop(xs, ys), F.when(denom > 0, denom))
    return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def trimmed_lower(c: str | Column) -> Column:
    """Lower-case text with all surrounding white space removed."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def level_or_null(c: str | Column, levels: Sequence[str]) -> Column:
    """The trimmed, lower-cased value if it is one of ``levels``, else NULL."""
    v = trimmed_lower(c)
    return F.when(v.isin(*levels), v)


def encode_binary(c: str | Column, one: str, zero: str) -> Column:
    """1 for ``one``, 0 for ``zero`` (case and white space ignored), NULL otherwise."""
    v = trimmed_lower(c)
    return F.when(v == one, F.lit(1)).when(v == zero, F.lit(0)).cast("int")


def season_of(ts: str | Column) -> Column:
    """Meteorological season of a timestamp's month; NULL without a timestamp."""
    m = F.month(col(ts))
    return (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer").when(m.isNotNull(), "fall"))


def parse_timestamp(c: str | Column, formats: Iterable[str]) -> Column:
    """First format that parses the trimmed text, as a wall-clock timestamp.

    Text that matches no format, impossible dates and NULL give NULL. The text is
    read as UTC and counted from 1970, so the session's time zone plays no part.
    """
    text = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    instant = F.coalesce(*[F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(f + "XXX")) for f in formats])
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=F.unix_seconds(instant))


def keyed_uniform(seed: int | Column, *parts: str | Column) -> Column:
    """A uniform draw in (0, 1) that depends only on the seed and the key parts.

    The first 13 hex digits of an MD5 digest give 52 random bits; the value does
    not depend on row order or partitioning, unlike ``rand(seed)``.
    """
    seed_c = seed if isinstance(seed, Column) else F.lit(int(seed))
    items = [seed_c.cast("string")] + [p.cast("string") if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    bits = F.conv(F.substring(F.md5(F.concat_ws("|", *items)), 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 52))


def keyed_normal(seed: int | Column, *parts: str | Column) -> Column:
    """A standard normal draw from two keyed uniforms (Box–Muller)."""
    u1 = keyed_uniform(seed, *parts, "bm1")
    u2 = keyed_uniform(seed, *parts, "bm2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * presets.PI) * u2)


def keyed_exponential(seed: int | Column, mean: Column, *parts: str | Column) -> Column:
    """An exponential draw with the given mean (inverse CDF of a keyed uniform)."""
    return -mean * F.log(keyed_uniform(seed, *parts))


def stable_seed(global_seed: int, key: str | Column) -> Column:
    """A non-negative 64-bit seed derived from a global seed and a key."""
    digest = F.md5(F.concat_ws("|", F.lit(str(global_seed)), col(key).cast("string"), F.lit("session")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uuid_text(high: str | Column, low: str | Column) -> Column:
    """Two 64-bit values printed as a UUID: 32 lower-case hex digits, 8-4-4-4-12."""
    hexed = F.concat(F.lpad(F.lower(F.hex(col(high).cast("bigint"))), 16, "0"),
                     F.lpad(F.lower(F.hex(col(low).cast("bigint"))), 16, "0"))
    return F.concat_ws("-", F.substring(hexed, 1, 8), F.substring(hexed, 9, 4), F.substring(hexed, 13, 4),
                       F.substring(hexed, 17, 4), F.substring(hexed, 21, 12))

"""Percent and count formatting done in exact integer arithmetic.

Shares are rounded half to even from the exact fraction ``n / total``, so
1 of 8 is ``12%`` and 1 of 32 is ``3.12%``. Doing it on integers avoids the
binary-fraction surprises of rounding a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_ratio(numerator: Column, denominator: Column) -> Column:
    """Integer nearest to ``numerator / denominator`` (both non-negative longs), ties to even."""
    num = numerator.cast("long")
    den = F.when(denominator > 0, denominator.cast("long"))
    r = F.pmod(num, den)
    q = ((num - r).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    bump = F.when(2 * r > den, 1).when((2 * r == den) & (q % 2 == 1), 1).otherwise(0)
    return q + bump


def format_percent(n: Column | str, total: Column | str, decimals: int = 2) -> Column:
    """``100 * n / total`` with ``decimals`` places and a percent sign, e.g. ``33.33%``."""
    scale = 10 ** decimals
    units = round_half_even_ratio(_col(n).cast("long") * (100 * scale), _col(total))
    whole = F.floor(units / scale).cast("long").cast("string")
    if decimals == 0:
        return F.concat(whole, F.lit("%"))
    frac = F.lpad((units % scale).cast("string"), decimals, "0")
    return F.when(units.isNotNull(), F.concat(whole, F.lit("."), frac, F.lit("%")))


def format_count_percent(n: Column | str, total: Column | str) -> Column:
    """``N (P%)``: N with comma thousands separators, P a whole percent, half to even."""
    n = _col(n)
    pct = round_half_even_ratio(n.cast("long") * 100, _col(total))
    return F.concat(F.format_number(n, 0), F.lit(" ("), pct.cast("string"), F.lit("%)"))

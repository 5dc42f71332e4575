"""Short display text for money and measures, as the dashboard cards show them.

The unit is chosen on the unrounded value, and negative values are never
abbreviated, so 999,999 reads ``1000.00 K`` and -1,234.5 reads ``-1,234``.
The value is scaled as a double and rounded once, half-to-even on its exact
binary value, which is what ``format_number`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit thresholds and suffixes, largest first.
UNITS = ((10**9, "B"), (10**6, "M"), (10**3, "K"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_pattern(c: Column, pattern: str) -> Column:
    """``format_number`` with a decimal-format pattern such as ``0.00`` or ``#,##0``."""
    return F.call_function("format_number", c, F.lit(pattern))


def _compact(value: Column, decimals: int, separator: str, prefix: str) -> Column:
    v = value.cast("decimal(38,6)")
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    out = None
    for threshold, suffix in UNITS:
        scaled = v.cast("double") / F.lit(float(threshold))
        text = F.concat(F.lit(prefix), format_pattern(scaled, pattern), F.lit(separator + suffix))
        cond = v >= F.lit(threshold)
        out = F.when(cond, text) if out is None else out.when(cond, text)
    small = F.concat(F.lit(prefix), format_pattern(v.cast("double"), "#,##0"))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(small))


def compact_currency(c: Column | str, symbol: str = "R$", decimals: int = 2) -> Column:
    """Currency label: ``R$1.50 M``, ``R$1.00 K``; below 1,000 ``R$999``."""
    return _compact(_col(c), decimals, " ", symbol)


def compact_number(c: Column | str, decimals: int = 1) -> Column:
    """Axis label: ``1.2K``, ``3.4M``, ``1.0B``; below 1,000 ``999``."""
    return _compact(_col(c), decimals, "", "")


def fixed(c: Column | str, decimals: int, suffix: str = "") -> Column:
    """Number with a fixed count of decimals and no thousands separator."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(format_pattern(col.cast("double"), pattern), F.lit(suffix))
    )

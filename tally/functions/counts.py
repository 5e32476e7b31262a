"""Counts delivered as text, and integer percentages computed from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends)."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def parse_count(c: Column) -> Column:
    """A delivered count as bigint: the trimmed text when it is only decimal
    digits, else null.  ``' 37'`` gives 37; ``'1 204'``, ``'12.0'``, ``'-'`` and
    ``''`` give null, as does a number too large for a bigint."""
    t = trim_space(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def _integral_divide(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def basis_points(n: Column, d: Column) -> Column:
    """``n / d`` in hundredths of a percent, rounded half up, in exact integer
    arithmetic: ``floor((20000 n + d) / (2 d))``; null when ``d`` is 0 or null."""
    n = n.cast("decimal(20,0)")
    d = d.cast("decimal(20,0)")
    return F.when(d != 0, _integral_divide(n * 20000 + d, d * 2))


def percent_text(bp: Column) -> Column:
    """Basis points written as the delivered percentage text: ``705`` -> ``'7,05'``."""
    return F.when(
        bp.isNotNull(),
        F.concat(
            _integral_divide(bp, F.lit(100)).cast("string"),
            F.lit(","),
            F.lpad(F.pmod(bp, F.lit(100)).cast("string"), 2, "0"),
        ),
    )


def exact_ratio(n: Column, d: Column) -> Column:
    """``n / d`` as a decimal with 19 fractional digits, for ordering by share
    without float ties; null when ``d`` is 0 or null."""
    return F.when(d != 0, n.cast("decimal(18,0)") / d.cast("decimal(18,0)"))

"""Exact decimal arithmetic for VWAP.

Sums of ``decimal(18,8)`` prices and quantities are exact in Spark
(``decimal(38,16)`` notional, ``decimal(28,8)`` volume) and their quotient is
``decimal(38,8)`` rounded half up once. Other scales must not round twice, so
they are computed from an exact integer quotient and remainder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

NOTIONAL = "decimal(38,16)"
VOLUME = "decimal(28,8)"
PRICE = "decimal(38,8)"


def vwap(notional: Column, qty: Column, scale: int = 8) -> Column:
    """``notional / qty`` rounded half away from zero once to ``scale`` places.

    NULL when ``qty`` is zero. For ``scale == 8`` this is Spark's own decimal
    division. For smaller scales, with ``a = |notional|`` and
    ``b = |qty| * 10^-scale`` (exact), the result in units of ``10^-scale`` is
    the integral quotient of ``a / b`` plus one when twice the remainder
    reaches ``b``; so 1.004999999 at scale 2 gives 1.00, never 1.01.
    """
    n = notional.cast(NOTIONAL)
    q = qty.cast(VOLUME)
    if scale == 8:
        return F.try_divide(n, q)
    if not 0 <= scale < 8:
        raise ValueError("scale must be between 0 and 8")
    step = F.lit(Decimal(1).scaleb(-scale))
    a = F.abs(n)
    b = F.abs(q) * step
    remainder = a % b
    quotient = F.try_divide(a - remainder, b).cast("decimal(38,0)")
    rounded = quotient + F.when(remainder * 2 >= b, F.lit(1)).otherwise(F.lit(0))
    signed = F.when((n < 0) != (q < 0), -rounded).otherwise(rounded)
    value = signed.cast("decimal(36,0)") * step
    return F.when(q == 0, F.lit(None)).otherwise(value).cast(f"decimal(38,{scale})")


def truncate_to(x: Column, scale: int, target: str) -> Column:
    """Truncate toward zero to ``scale`` places, then cast to ``target``.

    NULL when the truncated value does not fit ``target``.
    """
    return F.when(x >= 0, F.floor(x, scale)).otherwise(F.ceil(x, scale)).try_cast(target)

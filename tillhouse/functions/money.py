"""Sum and round monetary amounts so that reports are stable to the cent regardless of partitioning or data volume.

Floating-point addition is order-dependent, which can change how a total ending in half a cent is rounded. Each
amount is therefore split into whole units, whole millionths (micros) and a residual. The first two sum exactly, and
ten times as fast as decimals. Decimal arithmetic is only used to combine the three sums.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_MILLION = 1e6
# Maximum relative error between a double and the decimal it represents, after parsing and multiplication.
_FLOAT_TOLERANCE = 2**-51


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Return the sum of the non-null amounts in a group or window as a double, or null if there are none."""
    units, micros, residual = _component_sums(amount, over)
    return F.coalesce(_to_decimal(units, micros).cast("double"), units) + residual


def rounded_sum(amount: Column | str) -> Column:
    """Return ``money_sum`` rounded once, half up, to two places. Falls back to whole units on decimal overflow."""
    units, micros, residual = _component_sums(amount)
    total = _to_decimal(units, micros) + residual.cast("decimal(24, 12)")
    return F.coalesce(F.round(total, 2).cast("double"), units)


def rounded_mean(amount: Column | str, count: Column) -> Column:
    """Divide the sum of amounts by ``count`` and round once, half up, to two places. Amounts must be non-negative."""
    units, micros, residual = _component_sums(amount)
    total = (_to_decimal(units, micros) + residual.cast("decimal(24, 12)")).try_cast(
        "decimal(33, 12)"
    )
    approx_mean = F.try_divide(units, count)
    cents = F.when(
        approx_mean < 1e16, F.call_function("div", 200 * total + count, 2 * count)
    )
    return F.coalesce((cents * F.lit(Decimal("0.01"))).cast("double"), approx_mean)


def _component_sums(
    amount: Column | str, over: WindowSpec | None = None
) -> list[Column]:
    amount = F.col(amount) if isinstance(amount, str) else amount
    units = F.rint(amount)
    micros = F.rint((amount - units) * _MILLION)
    remainder = amount - units - micros / _MILLION
    residual = F.when(
        F.abs(remainder).between(F.abs(amount) * _FLOAT_TOLERANCE, 1), remainder
    ).otherwise(0.0)
    sums = [
        F.sum(component) for component in (units, micros.try_cast("long"), residual)
    ]
    return sums if over is None else [total.over(over) for total in sums]


def _to_decimal(units: Column, micros: Column) -> Column:
    return units.try_cast("decimal(24, 0)") + micros.cast("decimal(19, 0)") * F.lit(
        Decimal("0.000001")
    )

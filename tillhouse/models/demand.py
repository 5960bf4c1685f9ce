"""Top-down forecasting of monthly unit demand per category.

A single category's monthly series is too noisy to estimate trend and seasonality. The total across categories is
therefore forecast first, from the same month in all prior years, adjusted for growth. It is then allocated by each
category's recent share, adjusted by an annual seasonal harmonic fitted per category with ridge shrinkage.
"""

import math
from collections.abc import Mapping
from datetime import date
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.session import materialize

# Exponential decay factor: the weight of each year relative to the following year.
_YEAR_DECAY = 0.7
# Pseudocount added to both periods of the growth ratio, to shrink low-volume estimates towards no growth.
_GROWTH_SHRINKAGE = 100.0
_SHARE_HALF_LIFE_MONTHS = 24
# Ridge penalty: a category needs about twice this many units for its seasonal estimate to get half weight.
_SEASONALITY_SHRINKAGE = 50.0
_RADIANS_PER_MONTH = math.pi / 6


def forecast_demand(sales: DataFrame, first_month: date, months: int = 3) -> DataFrame:
    """Forecast ``months`` months starting at ``first_month``, using only earlier sales.

    Each row also includes the actual units sold and the trailing twelve-month mean as a baseline.
    Only the monthly totals across categories are collected to the driver.
    """
    step, units = F.col("step"), F.col("units")
    monthly = materialize(
        sales.filter(F.isnotnull("order_date"))
        .groupBy(
            "category",
            (month_index("order_date") - month_index(F.lit(first_month))).alias("step"),
        )
        .agg(F.sum("quantity").alias("units"))
    )
    totals = dict(monthly.filter(step < 0).groupBy("step").sum("units").collect())

    def sum_units_where(condition: Column) -> Column:
        return F.sum(F.when(condition, units).otherwise(0))

    forecasts = [
        F.struct(
            F.add_months(F.lit(first_month.replace(day=1)), horizon).alias(
                "month_start"
            ),
            sum_units_where(step == horizon).alias("actual_units"),
            (sum_units_where(step.between(-12, -1)) / 12).alias("baseline_units"),
            (
                forecast_total_units(totals, horizon) * _expected_share(totals, horizon)
            ).alias("forecast_units"),
        )
        for horizon in range(months)
    ]
    return (
        monthly.groupBy("category")
        .agg(F.min(step).alias("first_step"), F.array(*forecasts).alias("forecasts"))
        .filter(F.col("first_step") < 0)
        .select("category", F.inline("forecasts"))
    )


def forecast_total_units(totals: Mapping[int, int], horizon: int) -> float:
    """Forecast total units across categories for month ``horizon``, from ``totals`` keyed by month (-1, -2, ...)."""
    weights = {
        month: _YEAR_DECAY ** ((-1 - month) // 12)
        for month in totals
        if month - 12 in totals
    }
    current, prior = (
        sum(weight * totals[month - lag] for month, weight in weights.items())
        for lag in (0, 12)
    )
    growth = (current + _GROWTH_SHRINKAGE) / (prior + _GROWTH_SHRINKAGE)
    units_by_age = {
        (horizon - month) // 12: units
        for month, units in totals.items()
        if (horizon - month) % 12 == 0
    }
    if units_by_age:
        # Pool sales before dividing by growth-adjusted exposure, so growth doesn't amplify an isolated old order.
        min_age = min(units_by_age)
        weighted_units = sum(
            units * _YEAR_DECAY ** (age - min_age)
            for age, units in units_by_age.items()
        )
        log_exposure = np.logaddexp.reduce(
            [(age - min_age) * math.log(_YEAR_DECAY / growth) for age in units_by_age]
        )
        return weighted_units * growth ** (1 + horizon // 12) * math.exp(-log_exposure)
    return fmean([units for month, units in totals.items() if month >= -12] or [0])


def _expected_share(totals: Mapping[int, int], horizon: int) -> Column:
    """Aggregate a category's monthly rows into its expected share of total units in month ``horizon``."""
    step = F.col("step")
    weighted_units = F.when(
        step < 0, F.col("units") * F.pow(2.0, step / _SHARE_HALF_LIFE_MONTHS)
    )
    weighted_totals = {
        month: units * 2 ** (month / _SHARE_HALF_LIFE_MONTHS)
        for month, units in totals.items()
    }
    share = F.coalesce(
        F.try_divide(
            F.sum(weighted_units), F.lit(float(sum(weighted_totals.values())))
        ),
        F.lit(0.0),
    )

    # Fit only the cosine term, which peaks in the forecast month; the orthogonal sine term is zero there.
    harmonic = {
        month: math.cos((month - horizon) * _RADIANS_PER_MONTH) for month in totals
    }
    observed = F.sum(weighted_units * F.cos((step - horizon) * _RADIANS_PER_MONTH))
    expected = share * sum(
        units * harmonic[month] for month, units in weighted_totals.items()
    )
    sum_of_squares = share * sum(
        units * harmonic[month] ** 2 for month, units in weighted_totals.items()
    )
    return share * F.greatest(
        1 + (observed - expected) / (sum_of_squares + _SEASONALITY_SHRINKAGE),
        F.lit(0.0),
    )

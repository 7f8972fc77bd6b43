"""Top-down forecast of daily units per category.

Daily sales for a single category are noisy, so trend and weekly seasonality are estimated for the
whole marketplace. That forecast is then allocated to categories by their recent share of units.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    zeroifnull,
)

from ordermart.models import Models
from ordermart.models.lookups import with_category
from ordermart.scratch import cut_lineage

# Half-life of the exponential decay weights applied to the full sales history.
HALF_LIFE_WEEKS = 13


def category_demand_forecast(models: Models, start: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days from ``start``, using earlier sales only, beside the actual units."""
    daily_units_df = cut_lineage(
        with_category(models["fact_sales"].dropna(subset="purchased_date"), models)
        .groupBy("category", datediff("purchased_date", lit(start)).alias("offset"))
        .agg(count("*").alias("units"))
    )
    history_df = daily_units_df.filter(col("offset") < 0)
    # Safe to collect to the driver: one row per day, regardless of sales volume.
    units_by_offset = dict(history_df.groupBy("offset").agg(F.sum("units")).collect())

    last_week = max(units_by_offset, default=0) // 7
    recency_weight = F.pow(
        0.5, (last_week - floor(col("offset") / 7)) / HALF_LIFE_WEEKS
    )
    recent_units = F.sum(col("units") * recency_weight)
    daily_forecast = lit(_market_forecast(units_by_offset, days)).cast("array<double>")
    return (
        history_df.groupBy("category")
        .agg(recent_units.alias("recent_units"))
        .select(
            "category",
            (col("recent_units") / history_df.agg(recent_units).scalar()).alias(
                "share"
            ),
            posexplode(daily_forecast).alias("offset", "market_units"),
        )
        .join(daily_units_df, ["category", "offset"], "left")
        .select(
            "category",
            date_add(lit(start), col("offset")).alias("date_day"),
            zeroifnull("units").alias("actual_units"),
            (col("share") * col("market_units")).alias("forecast_units"),
        )
    )


def _market_forecast(units_by_offset: dict[int, int], days: int) -> list[float]:
    """Forecast daily marketplace units as a linear weekly trend times a day-of-week profile."""
    if not units_by_offset:
        return []
    weeks = np.arange(min(units_by_offset) // 7, 0)
    daily_units = [units_by_offset.get(offset, 0) for offset in range(7 * weeks[0], 0)]
    units_by_week = np.reshape(daily_units, (len(weeks), 7))
    weights = 0.5 ** (-weeks / HALF_LIFE_WEEKS)
    degree = 1 if len(weeks) >= HALF_LIFE_WEEKS else 0
    trend = np.polynomial.Polynomial.fit(
        weeks, units_by_week.sum(axis=1), degree, w=np.sqrt(weights)
    )
    seasonality = weights @ units_by_week
    horizon = np.arange(days)
    return (
        np.maximum(trend(horizon // 7), 0)
        * seasonality[horizon % 7]
        / seasonality.sum()
    ).tolist()

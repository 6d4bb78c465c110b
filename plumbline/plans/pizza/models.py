"""Production planning models: batch cost regression and pizza demand forecasting."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    try_divide,
    when,
)

from plumbline.functions.columns import any_null
from plumbline.plans.pizza.load import PizzaSource
from plumbline.plans.pizza.tables import BATCH, PIZZA_TYPE, SALE, TYPE_ID
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

FORECAST_TABLE = "analytics.pizza_demand_forecast"
# Huber loss switches from quadratic to linear at this multiple of the median absolute residual,
# about 1.345 standard deviations.
HUBER_DELTA = 2.0
HUBER_ITERATIONS = 50


@job
def fit_batch_costs(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each pizza type's fixed cost per batch and variable cost per pizza.

    Runs a least-squares regression of labor plus energy cost on the quantity produced, over batches
    that have both costs. The fit requires two distinct quantities, and `r_squared` also requires
    two distinct costs.
    """
    batches_df = PizzaSource(spark, source_dir, settings).accepted(
        BATCH, with_ids=False
    )
    quantity = col("quantity_produced")
    cost = col("labor_cost") + col("energy_cost")
    quantities_vary = F.min(quantity) < F.max(quantity)
    costs_vary = F.min(cost) < F.max(cost)
    return (
        batches_df.filter(~any_null([TYPE_ID, "labor_cost", "energy_cost"]))
        .groupBy(TYPE_ID)
        .agg(
            count("*").alias("batch_count"),
            when(quantities_vary, regr_intercept(cost, quantity)).alias("fixed_cost"),
            when(quantities_vary, regr_slope(cost, quantity)).alias("variable_cost"),
            when(quantities_vary & costs_vary, regr_r2(cost, quantity)).alias(
                "r_squared"
            ),
        )
    )


@job
def forecast_pizza_demand(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    history_start: date = date(2024, 1, 1),
    history_end: date = date(2024, 12, 3),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each pizza type's daily sales after the history period, for batch planning.

    A forecast is the type's baseline units for that weekday multiplied by the linear trend in total
    sales. Types with no sales history get 0. Overwrites `analytics.pizza_demand_forecast` with the
    forecasts and actuals, and `analytics.pizza_demand_forecast_error` with the error metrics.
    """
    history_dates = [
        history_start + timedelta(n)
        for n in range((history_end - history_start).days + 1)
    ]
    if len(history_dates) < 14 or horizon_days < 1:
        raise ValueError(
            "a forecast needs two weeks of history and at least one day ahead"
        )
    source = PizzaSource(spark, source_dir, settings)
    sales_df = source.accepted(SALE, with_ids=False).filter(isnotnull(TYPE_ID))
    daily_sales_df = materialize(
        sales_df.groupBy(TYPE_ID, col("sale_date").alias("day")).agg(
            F.sum("quantity_sold").alias("units")
        )
    )
    history_df = daily_sales_df.filter(col("day").between(history_start, history_end))
    weekday_factors, trend = _fit_seasonality_and_trend(history_df, history_dates)

    forecast_dates = [history_end + timedelta(n) for n in range(1, horizon_days + 1)]
    forecast_units = greatest(col("usual_units") * trend, lit(0.0))
    forecasts_df = (
        source.accepted(PIZZA_TYPE)
        .select(TYPE_ID, explode(lit(forecast_dates)).alias("day"))
        .withColumn("weekday", F.weekday("day"))
        .join(
            _baseline_units(history_df, history_dates, weekday_factors),
            [TYPE_ID, "weekday"],
            "left",
        )
        .join(daily_sales_df.filter(col("day") > history_end), [TYPE_ID, "day"], "left")
        .select(
            TYPE_ID,
            col("day").alias("forecast_date"),
            coalesce("units", lit(0)).alias("actual_units"),
            forecast_units.alias("forecast_units"),
        )
    )
    warehouse = Warehouse(spark, settings.warehouse_dir)
    stored_df = warehouse.snapshot(FORECAST_TABLE).replace(forecasts_df)
    error = col("forecast_units") - col("actual_units")
    metrics_df = stored_df.agg(
        count("*").alias("forecasts"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        avg(error * error).alias("mean_squared_error"),
    )
    warehouse.snapshot(f"{FORECAST_TABLE}_error").replace(metrics_df)
    return stored_df


def _fit_seasonality_and_trend(
    history_df: DataFrame, history_dates: list[date]
) -> tuple[list[float], Column]:
    """Return weekday factors and a trend expression over `day`, relative to mean daily sales.

    Both are fitted to the actual daily totals across all types. The regression is robust so that
    an outlier, such as a mistyped quantity, can't distort every type's forecast.
    """
    units_by_day = dict(history_df.groupBy("day").agg(F.sum("units")).collect())
    daily_totals = np.array(
        [units_by_day.get(day, 0) for day in history_dates], dtype=float
    )
    weekdays = np.array([day.weekday() for day in history_dates])
    midpoint = (len(history_dates) - 1) / 2
    design_matrix = np.column_stack(
        [np.eye(7)[weekdays], np.arange(len(history_dates)) - midpoint]
    )
    *weekday_levels, slope = _huber_fit(design_matrix, daily_totals)
    mean_level = float(np.mean(np.take(weekday_levels, weekdays)))
    if mean_level < 1:
        return [1.0] * 7, lit(1.0)
    trend = 1 + slope / mean_level * (datediff("day", lit(history_dates[0])) - midpoint)
    return [level / mean_level for level in weekday_levels], greatest(trend, lit(0))


def _huber_fit(design_matrix: np.ndarray, targets: np.ndarray) -> list[float]:
    """Fit Huber regression coefficients by iteratively reweighted least squares."""
    weights = np.ones(len(targets))
    for _ in range(HUBER_ITERATIONS):
        sqrt_weights = np.sqrt(weights)
        coefficients = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], targets * sqrt_weights
        )[0]
        abs_residuals = np.abs(targets - design_matrix @ coefficients)
        threshold = max(HUBER_DELTA * np.median(abs_residuals), 1)
        weights = threshold / np.maximum(abs_residuals, threshold)
    return coefficients.tolist()


def _baseline_units(
    history_df: DataFrame, history_dates: list[date], weekday_factors: list[float]
) -> DataFrame:
    """Estimate baseline demand (`usual_units`) per pizza type and `weekday`.

    Each type's weekday means are shrunk towards the shared weekday pattern, keeping only the
    deviation that sampling variance doesn't explain (James-Stein shrinkage).
    """
    units = col("units").cast("decimal(19,0)")
    weekday_stats = []
    for weekday, factor in enumerate(weekday_factors):
        day_count = sum(day.weekday() == weekday for day in history_dates)
        weekday_units = when(F.weekday("day") == weekday, units).otherwise(0)
        mean = F.sum(weekday_units).cast("double") / day_count
        mean_variance = (
            F.sum(weekday_units * weekday_units).cast("double") / day_count
            - mean * mean
        ) / (day_count - 1)
        prior_mean = F.sum(units).cast("double") / len(history_dates) * factor
        weekday_stats.append(
            struct(
                prior_mean.alias("shared"),
                (mean - prior_mean).alias("gap"),
                mean_variance.alias("noise"),
            )
        )
    type_window = Window.partitionBy(TYPE_ID)
    deviation = col("gap")
    deviation_weight = 1 - try_divide(
        F.sum("noise").over(type_window), F.sum(deviation * deviation).over(type_window)
    )
    return (
        history_df.groupBy(TYPE_ID)
        .agg(array(*weekday_stats).alias("week"))
        .select(TYPE_ID, posexplode("week").alias("weekday", "sales"))
        .select(TYPE_ID, "weekday", "sales.*")
        .withColumn(
            "usual_units",
            col("shared") + greatest(deviation_weight, lit(0.0)) * deviation,
        )
    )

"""Monthly demand forecasts per category, using classical decomposition into trend and seasonality.

Order lines are first aggregated by category and month. All later steps are window functions over the
monthly rows, so any number of categories can be fitted in parallel.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    first,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from cupel.functions.dates import to_month_index

HORIZON_MONTHS = 6

# Prior weight, in units sold, for shrinking a category's seasonal index towards the pooled index.
_SEASONALITY_PRIOR_UNITS = 500
# Half-life, in months, of the observation weights in the trend fit.
_TREND_HALF_LIFE = 12
# With this many months of history, the slope is shrunk by half.
_TREND_SHRINKAGE_MONTHS = 15


def forecast_demand(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast monthly units per category starting at ``cutoff``, which must be the first day of a month.

    ``actual`` is the units sold in the month and ``baseline`` is the monthly mean of the year before the cutoff,
    so the result doubles as a backtest. Only ``actual`` depends on order lines on or after the cutoff.
    """
    if cutoff.day != 1:
        raise ValueError(f"the cutoff {cutoff} is not the first day of a month")
    fitted = _add_trend(
        _add_seasonal_index(_build_monthly_series(sales, cutoff, horizon))
    )
    last_year_units = F.sum(when(col("step") >= -12, col("demand"))).over(
        Window.partitionBy("category")
    )
    return (
        fitted.withColumn("baseline", last_year_units / 12)
        .where("step >= 0")
        .select(
            "category",
            add_months(lit(cutoff), "step").alias("month"),
            col("units").alias("actual"),
            "baseline",
            greatest(col("trend") * col("season"), lit(0.0)).alias("forecast"),
        )
    )


def _build_monthly_series(sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Build a zero-filled monthly series up to the horizon per category with history; ``step`` 0 is the cutoff."""
    step = to_month_index(col("order_date")) - to_month_index(lit(cutoff))
    grouped_sales = sales.where("category IS NOT NULL AND quantity > 0").groupBy(
        "category", step.alias("step")
    )
    step_window = Window.partitionBy("category").orderBy("step")
    monthly_units = (
        grouped_sales.agg(F.sum("quantity").alias("units"))
        .where(col("step") < horizon)
        .withColumns(
            {
                "first_step": first("step").over(step_window),
                "next_step": lead("step", 1, horizon).over(step_window),
            }
        )
    )
    gap_filled = monthly_units.where("first_step < 0").select(
        "category",
        "units",
        posexplode(sequence("step", col("next_step") - 1)).alias("gap", "step"),
    )
    series = gap_filled.selectExpr("category", "step", "IF(gap = 0, units, 0) AS units")
    return series.withColumn("demand", when(col("step") < 0, col("units")))


def _add_seasonal_index(series: DataFrame) -> DataFrame:
    """Add ``season``: each calendar month's ratio of demand to the centred 12-month moving average."""
    step_window = Window.partitionBy("category").orderBy("step")
    edge_sum = lag("demand", 6).over(step_window) + lead("demand", 6).over(step_window)
    with_level = series.withColumn(
        "level",
        (F.sum("demand").over(step_window.rowsBetween(-5, 5)) + edge_sum / 2) / 12,
    )

    observed = F.sum(when(col("level").isNotNull(), col("demand")))
    level = F.sum("level")
    calendar_month = pmod("step", 12)
    pooled_window = Window.partitionBy(calendar_month)
    category_window = Window.partitionBy(calendar_month, "category")
    pooled_index = coalesce(
        try_divide(observed.over(pooled_window), level.over(pooled_window)), lit(1.0)
    )
    smoothed_index = (
        observed.over(category_window) + pooled_index * _SEASONALITY_PRIOR_UNITS
    ) / (level.over(category_window) + _SEASONALITY_PRIOR_UNITS)
    return with_level.withColumn("season", coalesce(smoothed_index, pooled_index))


def _add_trend(series: DataFrame) -> DataFrame:
    """Add ``trend``: a weighted least squares linear fit to the seasonally adjusted demand."""
    step = col("step").cast("double")
    adjusted = try_divide("demand", "season")
    weight = when(
        adjusted.isNotNull(), col("season") * F.pow(2.0, step / _TREND_HALF_LIFE)
    )
    category_window = Window.partitionBy("category")

    def mean(value: Column) -> Column:
        return try_divide(
            F.sum(weight * value).over(category_window),
            F.sum(weight).over(category_window),
        )

    slope = try_divide(
        mean(step * adjusted) - mean(step) * mean(adjusted),
        mean(step * step) - mean(step) ** 2,
    )
    # On a short history the slope mostly reflects seasonality. Its precision grows with the cube of the month count.
    precision = F.pow(count(weight).over(category_window) / _TREND_SHRINKAGE_MONTHS, 3)
    shrunk_slope = zeroifnull(slope) * precision / (precision + 1)
    return series.withColumn(
        "trend", mean(adjusted) + shrunk_slope * (step - mean(step))
    )

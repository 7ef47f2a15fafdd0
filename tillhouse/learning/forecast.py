"""Forecast monthly sales per category from trend and seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    median,
    percentile_approx,
    pmod,
    sequence,
    variance,
    when,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import or_zero, ratio_or_null
from tillhouse.reports.measures import summarise
from tillhouse.sources.scratch import materialize

# Half-life of the exponentially decaying weights used to fit the trend.
HALF_LIFE_MONTHS = 12

# A residual of this many times the expected seasonal sales gets half weight, and larger ones get
# less. A mistyped quantity could otherwise outweigh years of sales.
RESIDUAL_SCALE = 3

# A category uses the global seasonal factor unless it deviates by over this many standard errors.
OWN_SEASON_ERRORS = 3

# Ridge penalty added to the variance of the month offsets to shrink slopes from short histories.
SLOPE_DAMPING = 12.0


def forecast_category_sales(
    sales: DataFrame, first_month: date, horizon_months: int
) -> DataFrame:
    """Forecast `horizon_months` months from `first_month` for each category with earlier sales.

    `forecast_sales` is fitted only on earlier order lines. The result also includes `actual_sales`
    and `baseline_sales`, the mean of the twelve months before `first_month`. The lines are scanned
    once, and the model is fitted by aggregating their monthly totals.
    """
    start = lit(first_month)
    valid_sales = sales.dropna(subset=["category", "order_date"])
    monthly = materialize(
        summarise(valid_sales, ["category", "month_start"], ["total_sales"]).withColumn(
            "offset", month_index("month_start") - month_index(start)
        )
    )
    history = materialize(
        _downweight_outliers(_fill_missing_months(monthly.filter(col("offset") < 0)))
    )
    seasonal_factors = _seasonal_factors(history)
    future_months = (
        _fit_trends(history.join(seasonal_factors, ["category", "season"], "left"))
        .withColumn("offset", explode(sequence(lit(0), lit(horizon_months - 1))))
        .withColumn("season", pmod("offset", 12))
    )
    trend = col("level") + col("slope") * col("offset")
    prediction = trend * coalesce("factor", lit(1.0))
    return (
        future_months.join(seasonal_factors, ["category", "season"], "left")
        .join(monthly, ["category", "offset"], "left")
        .select(
            "category",
            add_months(start, col("offset")).alias("month_start"),
            or_zero("total_sales").alias("actual_sales"),
            "baseline_sales",
            greatest(prediction, lit(0.0)).alias("forecast_sales"),
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    return forecast.agg(
        *(
            F.sum(F.abs(col(f"{name}_sales") - col("actual_sales"))).alias(
                f"{name}_error"
            )
            for name in ("forecast", "baseline")
        )
    )


def _fill_missing_months(history: DataFrame) -> DataFrame:
    """Zero-fill the missing months since each category's first sale.

    Also adds `usual`, the category's median absolute monthly sales before filling.
    """
    category_window = Window.partitionBy("category")
    next_offset = lead("offset", default=0).over(category_window.orderBy("offset"))
    sales = col("total_sales").cast("double")
    median_sales = median(F.abs(sales)).over(category_window)
    spans = history.withColumns(
        {"span": sequence("offset", next_offset - 1), "usual": median_sales}
    )
    has_sales = col("month") == col("offset")
    return spans.withColumn("month", explode("span")).select(
        "category",
        "usual",
        col("month").alias("offset"),
        pmod("month", 12).alias("season"),
        when(has_sales, col("total_sales")).alias("total_sales"),
        greatest(when(has_sales, sales), lit(0.0)).alias("sales"),
    )


def _downweight_outliers(history: DataFrame) -> DataFrame:
    """Downweight the part of each month's `sales` that exceeds its seasonal expectation.

    The seasonal estimate is the lower median for the same calendar month, so a recurring peak
    leaves no residual regardless of its size.
    """
    season_window = Window.partitionBy("category", "season")
    seasonal_median = percentile_approx("sales", 0.5).over(season_window)
    expected = col("expected")
    residual = col("sales") - col("expected")
    weight = 1 / (1 + or_zero(ratio_or_null(residual, expected * RESIDUAL_SCALE)) ** 4)
    with_expected = history.withColumn("expected", greatest("usual", seasonal_median))
    return with_expected.withColumn(
        "sales", least("sales", expected + weight * residual)
    )


def _seasonal_factors(history: DataFrame) -> DataFrame:
    """Estimate a seasonal factor per category and calendar month, using complete years only.

    A factor is the ratio of a month's sales to its year's mean. Category factors are shrunk towards
    the global factor, keeping only the deviation that is significant given year-to-year variance.
    """
    year = floor(col("offset") / 12)

    def seasonal_index(*keys: str) -> Column:
        year_window = Window.partitionBy(*keys, year)
        is_full_year = count("*").over(year_window) == 12
        return when(
            is_full_year, ratio_or_null("sales", avg("sales").over(year_window))
        )

    global_sales = history.groupBy("offset", "season").agg(
        F.sum("sales").alias("sales")
    )
    global_factors = global_sales.withColumn("common", seasonal_index()).groupBy(
        "season"
    )
    global_factors = global_factors.agg(avg("common").alias("common"))
    sampling_variance = ratio_or_null(variance("own"), count("own"))
    category_factors = history.withColumn("own", seasonal_index("category")).groupBy(
        "category", "season"
    )
    category_factors = category_factors.agg(
        avg("own").alias("own"), sampling_variance.alias("noise")
    )
    deviation = col("own") - col("common")
    noise = avg("noise").over(Window.partitionBy("category"))
    weight = greatest(
        1 - ratio_or_null(OWN_SEASON_ERRORS**2 * noise, deviation**2), lit(0.0)
    )
    factor = col("common") + or_zero(weight * deviation)
    categories = history.select("category").distinct()
    seasons = categories.withColumn("season", explode(sequence(lit(0), lit(11))))
    joined = seasons.join(global_factors, "season").join(
        category_factors, ["category", "season"], "left"
    )
    return joined.select("category", "season", factor.alias("factor"))


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares trend to each category's seasonally adjusted sales."""
    offset = col("offset")
    factor = coalesce("factor", lit(1.0))
    adjusted = ratio_or_null("sales", factor)
    weight = F.pow(2, offset / HALF_LIFE_MONTHS) * factor

    def mean(value: Column) -> Column:
        return or_zero(ratio_or_null(F.sum(weight * value), F.sum(weight)))

    covariance = mean(offset * adjusted) - mean(offset) * mean(adjusted)
    slope = covariance / (mean(offset**2) - mean(offset) ** 2 + SLOPE_DAMPING)
    last_year_sales = or_zero(F.sum(when(offset >= -12, col("total_sales"))))
    return history.groupBy("category").agg(
        slope.alias("slope"),
        (mean(adjusted) - slope * mean(offset)).alias("level"),
        (last_year_sales.cast("double") / 12).alias("baseline_sales"),
    )

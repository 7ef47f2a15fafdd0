"""Volume check for missing or duplicated days in an export, which yearly totals would mask."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    dayofweek,
    explode,
    greatest,
    lit,
    percentile,
    sqrt,
    when,
)

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import or_zero
from tillhouse.reports.calendars import order_calendar

BASELINE_WEEKS = 6

# A day is flagged if its line count deviates by more than this fraction of the baseline...
RELATIVE_TOLERANCE = 0.75
# ...and by more than this many Poisson standard deviations (about the baseline's square root).
MAX_DEVIATIONS = 5


def check_daily_volume(crm_lines: DataFrame, as_of: date) -> DataFrame:
    """Compare each day's line count with the median for the same weekday in the preceding weeks.

    The date range extends at least to the day before `as_of`. A day is `not_judged` if its
    baseline (`usual_lines`) is null or so low that a count of zero could be random variation.
    The window operates on pre-aggregated data with one row per day.
    """
    daily_counts = crm_lines.groupBy(
        day_of("order_date").alias("calendar_date")
    ).count()
    end_date = greatest("calendar_date", lit(as_of - timedelta(1)))
    dates_to_cover = daily_counts.dropna().select(
        explode(array("calendar_date", end_date)).alias("order_date")
    )
    calendar_counts = order_calendar(dates_to_cover).join(
        daily_counts, "calendar_date", "left"
    )
    weekday_window = Window.partitionBy(dayofweek("calendar_date")).orderBy(
        "calendar_date"
    )
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)

    line_count = col("line_count")
    baseline = col("usual_lines")
    tolerance = greatest(
        baseline * RELATIVE_TOLERANCE, sqrt(baseline + 1) * MAX_DEVIATIONS
    )
    status = (
        when(line_count < baseline - tolerance, "too_low")
        .when(line_count > baseline + tolerance, "too_high")
        .when(tolerance < baseline, "pass")
        .otherwise("not_judged")
    )
    return (
        calendar_counts.select("calendar_date", or_zero("count").alias("line_count"))
        .withColumn("usual_lines", percentile(line_count, 0.5).over(baseline_window))
        .withColumn("status", status)
    )

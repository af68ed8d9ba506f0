"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_format, lit, weekday, year

from fleetloom.functions.evaluation import filter_not_null
from fleetloom.functions.time import utc_day

# Date range of the warehouse calendar: start inclusive, end exclusive.
CALENDAR_START = date(2019, 1, 1)
CALENDAR_END = date(2023, 12, 31)


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day from `start` (inclusive) to `end` (exclusive), in date order."""
    return _derive_date_attributes(_build_date_spine(spark, start, end))


def build_complete_calendar(
    staged: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Extend `build_calendar` with every UTC day that has an event. A timestamp decades off adds only that day."""
    event_days = filter_not_null(staged, "updated_at").select(utc_day("updated_at"))
    return _derive_date_attributes(
        _build_date_spine(staged.sparkSession, start, end)
        .union(event_days)
        .distinct()
        .orderBy("day")
    )


def _build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    offsets = spark.range((end - start).days, numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias("day"))


def _derive_date_attributes(days: DataFrame) -> DataFrame:
    day = col("day")
    return days.select(
        date_format(day, "yyyyMMdd").alias("date_id"),
        day.cast("string").alias("date_day"),
        year(day).cast("long").alias("year"),
        date_format(day, "yyyy-MM").alias("year_month"),
        date_format(day, "MM").alias("month"),
        F.day(day).cast("long").alias("day"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "EEEE").alias("day_of_week"),
        (weekday(day) >= 5).alias("is_weekend"),
    )

"""Profile the free-text hire dates and show how the reports parse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, substring, when, year

from hirelake.functions import dates
from hirelake.functions.text import mask_digits
from hirelake.operators.hire_counts import with_report_period
from hirelake.schemas import HIRES
from hirelake.sources.warehouse import read_table


def _read_hires_with_date_parts(spark: SparkSession, location: str) -> DataFrame:
    hires = with_report_period(read_table(spark, location, HIRES))
    month = dates.parse_local_month(col("datetime"))
    return hires.withColumn("hire_month", when(col("hire_year").isNotNull(), month))


def hire_date_parts(spark: SparkSession, location: str) -> DataFrame:
    """Parse each hire date into a status, timestamp, year, month and quarter."""
    raw_date = col("datetime")
    status = dates.date_status(raw_date).alias("date_status")
    timestamp = dates.parse_timestamp(raw_date).alias("hired_at")
    return _read_hires_with_date_parts(spark, location).select(
        "id", status, timestamp, "hire_year", "hire_month", "hire_quarter"
    )


def hire_years(spark: SparkSession, location: str) -> DataFrame:
    """Return each hire's raw date and its UTC year."""
    return _read_hires_with_date_parts(spark, location).select(
        "id", "datetime", "hire_year"
    )


def hire_months(spark: SparkSession, location: str) -> DataFrame:
    """Return each hire's raw date and the month parsed from characters 6 and 7, even if the date is invalid."""
    month = dates.parse_local_month(col("datetime")).alias("hire_month")
    return read_table(spark, location, HIRES).select("id", "datetime", month)


def hire_quarters(spark: SparkSession, location: str) -> DataFrame:
    """Return each hire's raw date and its reporting quarter."""
    return _read_hires_with_date_parts(spark, location).select(
        "id", "datetime", "hire_quarter"
    )


def hire_quarter_flags(spark: SparkSession, location: str) -> DataFrame:
    """One-hot encode each hire's quarter, for tools that can only sum columns."""
    flags = [
        when(col("hire_quarter") == quarter, 1).otherwise(0).alias(f"q{quarter}")
        for quarter in dates.QUARTERS
    ]
    return _read_hires_with_date_parts(spark, location).select(
        "id", "hire_year", *flags
    )


def date_format_census(spark: SparkSession, location: str) -> DataFrame:
    """Count total and valid hire dates per format, with an example from the hire with the lowest id."""
    raw_date = col("datetime")
    return (
        read_table(spark, location, HIRES)
        .groupBy(mask_digits(raw_date).alias("shape"))
        .agg(
            count("*").alias("hires"),
            count_if(dates.is_valid(raw_date)).alias("valid_hires"),
            min_by(raw_date, "id").alias("example"),
        )
    )


def offset_quarter_shifts(spark: SparkSession, location: str) -> DataFrame:
    """List hires whose local and UTC quarters differ, with the reporting period they are assigned to."""
    raw_date = col("datetime")
    # A UTC offset is less than a day, so only the first and last day of each quarter need parsing.
    is_quarter_boundary = substring(raw_date, 6, 5).isin(
        "01-01", "03-31", "04-01", "06-30", "07-01", "09-30", "10-01", "12-31"
    )
    hires = read_table(spark, location, HIRES).filter(is_quarter_boundary)
    parsed = hires.withColumns(
        {"written": dates.parse_local_date(raw_date), "utc": dates.utc_day(raw_date)}
    )
    return parsed.filter(F.quarter("written") != F.quarter("utc")).select(
        "id",
        "datetime",
        dates.quarter_label(year("written"), F.quarter("written")).alias(
            "written_period"
        ),
        dates.quarter_label(year("utc"), F.quarter("utc")).alias("utc_period"),
        dates.quarter_label(year("utc"), F.quarter("written")).alias("report_period"),
    )

"""Daily, quarterly and yearly hiring trends.

All window functions run over pre-aggregated counts, so partition size is bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    grouping_id,
    inline,
    lag,
    lit,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from hirelake.functions import dates
from hirelake.operators.hire_counts import (
    ID_COLUMNS,
    QUARTER_COLUMNS,
    count_hires,
    filter_by_hire_year,
    sum_hires_where,
    filter_known_departments,
    quarter_counts_by_year,
    with_report_period,
)
from hirelake.operators.inserts import deduplicate_new_rows
from hirelake.schemas import CREATE_REQUESTS, DEPARTMENTS, HIRES, REPORT_YEAR
from hirelake.sources.requests import REQUEST_ORDER, filter_complete_hire_requests
from hirelake.sources.warehouse import read_table, read_tables

_EPSILON = 1e-9


def hiring_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Count all hires by year, department and job, with subtotals at each ``grain`` and a grand total.

    Hires are pre-aggregated at the finest grain so that the rollup does not replicate raw rows for each grain.
    """
    keys = ("hire_year", *ID_COLUMNS)
    base_counts = count_hires(
        with_report_period(read_table(spark, location, HIRES)), *keys, "hire_quarter"
    )
    grain = get(lit(["job", "department", "year", "total"]), bit_count(grouping_id()))
    quarter_sums = [
        sum_hires_where(col("hire_quarter") == quarter).alias(f"q{quarter}")
        for quarter in dates.QUARTERS
    ]
    totals = base_counts.rollup(*keys).agg(
        grain.alias("grain"), F.sum("hires").alias("hires"), *quarter_sums
    )
    return totals.select("grain", *keys, "hires", *QUARTER_COLUMNS)


def count_hires_by_department_year(
    hires: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return ``(department_id, hire_year, q1, q2, q3, q4)`` for each known department and year with hires."""
    return filter_known_departments(
        quarter_counts_by_year(hires, ["department_id"]), departments
    )


def department_quarter_growth(spark: SparkSession, location: str) -> DataFrame:
    """Compare each department's hires quarter over quarter and year over year, with a year-to-date total."""
    yearly_counts = count_hires_by_department_year(
        *read_tables(spark, location, HIRES, DEPARTMENTS)
    )
    window = Window.partitionBy("department_id").orderBy("hire_year")
    hired_last_year = lag("hire_year").over(window) == col("hire_year") - 1
    yearly_counts = yearly_counts.withColumns(
        {
            f"last_{name}": when(hired_last_year, lag(name).over(window)).otherwise(0)
            for name in QUARTER_COLUMNS
        }
    )

    quarter_counts = [col(name) for name in QUARTER_COLUMNS]
    quarter_structs = [
        struct(
            lit(quarter).alias("hire_quarter"),
            col(f"q{quarter}").alias("hires"),
            col(f"q{quarter - 1}" if quarter > 1 else "last_q4").alias(
                "previous_quarter"
            ),
            col(f"last_q{quarter}").alias("previous_year"),
            sum(quarter_counts[:quarter]).alias("year_to_date"),
        )
        for quarter in dates.QUARTERS
    ]
    growth = try_divide(col("hires") - col("previous_year"), "previous_year")
    return yearly_counts.select(
        "department_id", "hire_year", inline(array(*quarter_structs))
    ).withColumn("growth", growth)


def hiring_spikes(
    spark: SparkSession,
    location: str,
    days: int = 28,
    factor: int = 5,
    min_hires: int = 5,
) -> DataFrame:
    """Detect spikes in a department's daily hires, such as those caused by bulk hiring or a duplicate load.

    A spike is at least ``min_hires`` hires and more than ``factor`` times the daily mean of the preceding ``days``.
    """
    hires = read_table(spark, location, HIRES).filter(col("department_id").isNotNull())
    dated_hires = hires.withColumn("hire_date", dates.utc_day(col("datetime")))
    daily_counts = dated_hires.groupBy("department_id", "hire_date").agg(
        count("hire_date").alias("hires")
    )
    lookback_window = (
        Window.partitionBy("department_id")
        .orderBy(unix_date("hire_date"))
        .rangeBetween(-days, -1)
    )
    with_baseline = daily_counts.withColumn(
        "prior_hires", coalesce(F.sum("hires").over(lookback_window), lit(0))
    )
    return with_baseline.filter(
        (col("hires") >= min_hires)
        & (col("hires") * days > col("prior_hires") * factor)
    )


def department_hiring_trend(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Fit a least-squares trend line to each department's twelve monthly hire counts."""
    hires, departments = read_tables(spark, location, HIRES, DEPARTMENTS)
    month = F.month(dates.utc_day(col("datetime"))).alias("month")
    monthly_counts = array(
        *[count_if(col("month") == month_number) for month_number in range(1, 13)]
    )
    series = (
        filter_by_hire_year(hires, year)
        .select("department_id", month)
        .groupBy("department_id")
        .agg(monthly_counts.alias("counts"))
    )
    points = filter_known_departments(series, departments).select(
        "department_id", posexplode("counts").alias("index", "y")
    )

    x, y = col("index") + 1, col("y")
    regression_stats = {
        "slope": regr_slope(y, x),
        "intercept": regr_intercept(y, x),
        "r_squared": when(F.min(y) < F.max(y), regr_r2(y, x)),
    }
    stat_columns = [
        when(F.abs(value) <= _EPSILON, 0.0).otherwise(value).alias(name)
        for name, value in regression_stats.items()
    ]
    return points.groupBy("department_id").agg(F.sum(y).alias("hires"), *stat_columns)


def late_reported_hires(spark: SparkSession, location: str) -> DataFrame:
    """Count late-arriving hires per quarter, where the create request was received after the quarter ended."""
    requests, hires = read_tables(spark, location, CREATE_REQUESTS, HIRES)
    hire_requests = filter_complete_hire_requests(requests).select(
        "id", "datetime", *REQUEST_ORDER
    )
    new_hires = deduplicate_new_rows(hire_requests, hires, REQUEST_ORDER)
    dated_hires = new_hires.withColumn("day", dates.utc_day(col("datetime"))).filter(
        col("day").isNotNull()
    )
    next_quarter_start = add_months(trunc("day", "quarter"), 3)
    days_late = (
        datediff(dates.timestamp_utc_day(col("received_at")), next_quarter_start) + 1
    )
    return dated_hires.groupBy(
        F.year("day").alias("hire_year"), F.quarter("day").alias("hire_quarter")
    ).agg(
        count("*").alias("hires"),
        count_if(days_late <= 0).alias("on_time"),
        count_if(days_late.between(1, 30)).alias("late_30"),
        count_if(days_late > 30).alias("late_more"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
    )

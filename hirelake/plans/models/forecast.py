"""Forecast each department's hires per quarter.

A forecast is the expected company total, times the department's share of it, times the quarter's share of
the department's year. Department trend and seasonality are shrunk towards the company's, more strongly for
departments with few hires. A backtest on the last known year sets the weight used to blend the model with a
seasonal naive baseline (the previous year's counts). All prior years are used, with exponentially decaying weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    coalesce,
    col,
    desc,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
)

from hirelake.functions.dates import QUARTERS
from hirelake.operators.hire_counts import (
    QUARTER_COLUMNS,
    quarter_counts_by_year,
    year_total,
)
from hirelake.schemas import DEPARTMENTS, HIRES, REPORT_YEAR
from hirelake.scratch import staged
from hirelake.sources.warehouse import read_tables

_YEARLY_DECAY = 0.6

# Shrinkage priors: the number of hires at which a department's own drift and seasonality get half weight.
_DRIFT_PRIOR = 40
_SEASON_PRIOR = 50

# A quarter is a spike above this multiple of the department's peak quarter in any other year, plus a margin.
_SPIKE_FACTOR = 3
_SPIKE_MARGIN = 10

# A company-wide quarter is a spike above this multiple of the count expected for its year and season.
_COMPANY_SPIKE_FACTOR = 1.5

_BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def forecast_quarterly_hires(
    spark: SparkSession, location: str, year: int = REPORT_YEAR + 1
) -> DataFrame:
    """Forecast each stored department's quarterly hires in ``year`` from prior years, alongside the actuals."""
    hires, departments = read_tables(spark, location, HIRES, DEPARTMENTS)
    departments = departments.select(col("id").alias("department_id"))
    series = staged(
        quarter_counts_by_year(hires, ["department_id"]).join(
            departments, "department_id", "left_semi"
        )
    )

    def blend_forecast(weight: float) -> Column:
        return weight * col("modelled") + (1 - weight) * col("last_year")

    errors = [
        F.sum(F.abs(blend_forecast(weight) - col("actual")))
        for weight in _BLEND_WEIGHTS
    ]
    backtest_errors = dict(
        zip(
            _BLEND_WEIGHTS,
            _predict_from_prior_years(series, departments, year - 1)
            .agg(*errors)
            .first(),
        )
    )
    best_weight = min(_BLEND_WEIGHTS, key=lambda weight: backtest_errors[weight] or 0)
    return (
        _predict_from_prior_years(series, departments, year)
        .withColumn("forecast", blend_forecast(best_weight))
        .drop("modelled")
    )


def _trim_spikes(history: DataFrame) -> DataFrame:
    """Cap spikes from bulk hiring and duplicate loads, which have no predictive value."""
    peak = F.max(greatest(*QUARTER_COLUMNS))
    department_window = Window.partitionBy("department_id")
    other_year_windows = (
        department_window.orderBy(direction("hire_year")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for direction in (asc, desc)
    )
    history_with_cap = history.withColumn(
        "ceiling",
        _SPIKE_FACTOR * greatest(*map(peak.over, other_year_windows)) + _SPIKE_MARGIN,
    )
    return history_with_cap.withColumns(
        {quarter: least(quarter, "ceiling") for quarter in QUARTER_COLUMNS}
    )


def _weighted_median(values: np.ndarray, ages: np.ndarray, totals: np.ndarray) -> float:
    """Return the median across years, down-weighting old years and those with few hires, such as mistyped years."""
    order = np.argsort(values)
    cumulative_weights = np.cumsum(
        (_YEARLY_DECAY ** (ages / 2) * totals / (totals + _SEASON_PRIOR))[order]
    )
    return float(
        values[order][np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    )


def _estimate_seasonality(company_counts: np.ndarray, ages: np.ndarray) -> np.ndarray:
    totals = company_counts.sum(axis=1)
    shares = np.array(
        [
            _weighted_median(quarter_counts / totals, ages, totals)
            for quarter_counts in company_counts.T
        ]
    )
    return shares / (shares.sum() or 1)


def _compute_non_spike_shares(
    company_counts: np.ndarray, ages: np.ndarray
) -> np.ndarray:
    """Return the share of hires per year and quarter not due to company-wide spikes, such as from a default date."""
    shares = np.ones_like(company_counts)
    is_complete_year = company_counts.all(axis=1)
    if is_complete_year.any():
        counts = company_counts[is_complete_year]
        seasonality = _estimate_seasonality(counts, ages[is_complete_year])
        expected_counts = (
            np.median(counts / seasonality, axis=1, keepdims=True) * seasonality
        )
        shares[is_complete_year] = np.where(
            counts > _COMPANY_SPIKE_FACTOR * expected_counts,
            expected_counts / counts,
            1,
        )
    return shares


def _lookup_by_year(years: np.ndarray, values: np.ndarray) -> Column:
    """Look up the value for each row's ``hire_year``. The date range limits the map to 9,999 entries."""
    return map_from_arrays(lit(years.astype(np.int32)), lit(values.astype(np.float64)))[
        col("hire_year")
    ]


def _predict_from_prior_years(
    series: DataFrame, departments: DataFrame, year: int
) -> DataFrame:
    """Return ``(department_id, hire_quarter, last_year, actual, modelled)``, fitted on the years before ``year``."""
    yearly_counts = series.withColumn("counts", array(*QUARTER_COLUMNS))
    measures = {
        "last_year": yearly_counts.filter(col("hire_year") == year - 1),
        "actual": yearly_counts.filter(col("hire_year") == year),
        "modelled": _forecast_quarterly_hires(
            _trim_spikes(series.filter(col("hire_year") < year)), year
        ),
    }
    for name, measure_df in measures.items():
        departments = departments.join(
            measure_df.select("department_id", "counts"), "department_id", "left"
        )
        departments = departments.withColumn(
            name, coalesce("counts", lit([0] * len(QUARTERS)))
        ).drop("counts")
    quarters = arrays_zip(lit(list(QUARTERS)).alias("hire_quarter"), *measures)
    return departments.select("department_id", inline(quarters))


def _forecast_quarterly_hires(history: DataFrame, year: int) -> DataFrame:
    """Return ``(department_id, counts)`` with the predicted hires for each quarter of ``year``."""
    yearly_sums = (
        history.groupBy("hire_year").agg(*map(F.sum, QUARTER_COLUMNS)).collect()
    )
    years, company_counts = np.hsplit(
        np.array(sorted(yearly_sums), dtype=float).reshape(-1, len(QUARTERS) + 1), [1]
    )
    years, ages = years.ravel(), year - years.ravel()
    if year - 1 not in years:
        return history.select(
            "department_id", lit(None).cast("array<long>").alias("counts")
        ).limit(0)
    non_spike_shares = _compute_non_spike_shares(company_counts, ages)
    shares_by_quarter = zip(QUARTER_COLUMNS, non_spike_shares.T)
    history = history.withColumns(
        {
            quarter: col(quarter) * _lookup_by_year(years, shares)
            for quarter, shares in shares_by_quarter
        }
    )

    totals = (company_counts * non_spike_shares).sum(axis=1)
    consecutive_idx = np.flatnonzero(np.diff(years) == 1) + 1
    growth = (
        _weighted_median(
            totals[consecutive_idx] / totals[consecutive_idx - 1],
            ages[consecutive_idx],
            totals[consecutive_idx - 1],
        )
        if len(consecutive_idx)
        else 1
    )

    # Centre time on its weighted mean so that share and drift can be fitted independently.
    weights = _YEARLY_DECAY ** (ages - 1)
    horizon = float(np.average(ages, weights=weights * totals))
    centred_times = horizon - ages
    time_variance = float(np.average(centred_times**2, weights=weights * totals))
    department_stats = history.groupBy("department_id").agg(
        F.sum(year_total() * _lookup_by_year(years, weights)).alias("weighted"),
        F.sum(year_total() * _lookup_by_year(years, weights * centred_times)).alias(
            "tilt"
        ),
        *[
            F.sum(col(quarter) * _lookup_by_year(years, np.sqrt(weights))).alias(
                quarter
            )
            for quarter in QUARTER_COLUMNS
        ],
    )
    drift = col("tilt") / (col("weighted") * time_variance + _DRIFT_PRIOR)
    department_share = (
        col("weighted")
        / float(weights @ totals)
        * exp(drift * horizon - drift * drift * time_variance / 2)
    )
    scale = (
        float(totals[-1] * growth) * department_share / (year_total() + _SEASON_PRIOR)
    )
    seasonality = zip(
        QUARTER_COLUMNS,
        _estimate_seasonality(company_counts * non_spike_shares, ages).tolist(),
    )
    means = [
        scale * (col(quarter) + _SEASON_PRIOR * seasonal_share)
        for quarter, seasonal_share in seasonality
    ]
    # The median minimises absolute error, and floor(mean + 1/3) approximates it for Poisson counts.
    return department_stats.select(
        "department_id", array(*[floor(mean + 1 / 3) for mean in means]).alias("counts")
    )

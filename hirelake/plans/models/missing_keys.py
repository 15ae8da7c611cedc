"""Model-based imputation of missing department and job ids, as an alternative to the default of 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when

from hirelake.operators.choices import ChoiceModel
from hirelake.operators.hire_counts import (
    ID_COLUMNS,
    count_hires,
    filter_by_hire_year,
    with_known_flag,
    with_report_period,
)
from hirelake.schemas import DEPARTMENTS, FOREIGN_KEY, HIRES, JOBS, REPORT_YEAR
from hirelake.scratch import staged
from hirelake.sources.warehouse import read_table, read_tables


def _predict_top_ids(
    spark: SparkSession, location: str, dimension: str, test_from: int, top: int
) -> DataFrame:
    """Predict one foreign key from the other, returning ``(id, split, choices)`` for test hires and those missing it."""
    label_col = FOREIGN_KEY[dimension]
    (feature_col,) = set(ID_COLUMNS) - {label_col}
    hires, dimension_df = read_tables(spark, location, HIRES, dimension)
    hires = with_report_period(hires)
    counts = count_hires(
        hires.filter(col("hire_year") < test_from), *ID_COLUMNS, "hire_year"
    )
    training_counts = with_known_flag(
        counts, dimension_df, label_col, "labelled"
    ).filter("labelled")
    model = ChoiceModel.fit(
        training_counts, feature_col, label_col, last_year=test_from - 1, top=top
    )

    hires = with_known_flag(hires, dimension_df, label_col, "labelled")
    split = when(col(label_col).isNull(), "missing").when(
        col("labelled") & (col("hire_year") >= test_from), "test"
    )
    return model.predict(
        hires.select("id", split.alias("split"), feature_col).dropna(subset="split"),
        "choices",
    )


def predict_missing_department(
    spark: SparkSession, location: str, test_from: int = REPORT_YEAR + 1
) -> DataFrame:
    """Predict a hire's department from its job, training on the years before ``test_from``.

    ``split`` is ``missing`` for hires without a department. It is ``test`` for later hires with a known
    department, which serve as a holdout set for evaluation.
    """
    predictions = _predict_top_ids(spark, location, DEPARTMENTS, test_from, top=1)
    return predictions.select(
        "id", "split", get("choices", 0).alias("predicted_department_id")
    )


def suggest_missing_job(
    spark: SparkSession, location: str, test_from: int = REPORT_YEAR + 1, top: int = 3
) -> DataFrame:
    """Suggest a hire's most likely jobs from its department, training on the years before ``test_from``.

    ``split`` is ``missing`` for hires without a job, which are excluded from the quarterly report. It is ``test``
    for later hires with a known job, which serve as a holdout set for evaluation.
    """
    suggestions = _predict_top_ids(spark, location, JOBS, test_from, top)
    return suggestions.select("id", "split", col("choices").alias("suggested_job_ids"))


def allocate_incomplete_hires(
    spark: SparkSession, location: str, year: int = REPORT_YEAR, steps: int = 10
) -> DataFrame:
    """Estimate a year's hires per department and job, allocating those that are missing one of the two keys.

    Each expectation-maximisation step distributes these hires across their candidate pairs in proportion
    to the previous estimates. All steps run on aggregated data with one row per pair.
    """
    counts = staged(
        count_hires(
            filter_by_hire_year(read_table(spark, location, HIRES), year),
            *ID_COLUMNS,
            name="observed",
        )
    )
    pairs = counts.dropna().withColumn("estimated", col("observed").cast("double"))
    for key, other_key in (ID_COLUMNS, reversed(ID_COLUMNS)):
        incomplete_counts = counts.filter(col(other_key).isNull()).select(
            key, col("observed").alias(f"only_{key}")
        )
        pairs = pairs.join(incomplete_counts, key, "left").fillna({f"only_{key}": 0})

    for step in range(steps):
        # Start with the previous step's last key to reuse its partitioning, which halves the shuffles.
        for key in reversed(ID_COLUMNS) if step % 2 else ID_COLUMNS:
            rate = col(f"only_{key}") / F.sum("estimated").over(Window.partitionBy(key))
            pairs = pairs.withColumn(f"rate_{key}", rate)
        allocated = col("estimated") * sum(col(f"rate_{key}") for key in ID_COLUMNS)
        pairs = pairs.withColumn("estimated", col("observed") + allocated)
    return pairs.select(*ID_COLUMNS, "observed", "estimated")

"""Learn the top-k labels for each value of a single categorical feature.

Labels are ranked by co-occurrence with the feature value, then by overall frequency, which is also the
fallback for rare, unseen or null values. Older years can be down-weighted by a decay factor, selected by
validating on the last training year. Training needs only aggregated counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from hirelake.scratch import staged

# Candidate yearly decay factors for example weights; the first is the fallback.
DECAYS = (1.0, 0.5, 0.125)


@dataclass(frozen=True)
class ChoiceModel:
    """A frequency-based model holding the ``top`` most likely labels per feature value and overall."""

    feature: str
    top: int
    decay: float
    per_value: DataFrame
    overall: list[int]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_col: str,
        label_col: str,
        last_year: int,
        top: int,
    ) -> ChoiceModel:
        """Train on counts of ``hires`` per feature, label and ``hire_year``, which must not exceed ``last_year``."""
        age = last_year - col("hire_year")
        counts = staged(
            examples.select(feature_col, label_col, age, "hires").toDF(
                feature_col, "label", "age", "count"
            )
        )
        decay = _select_decay(counts, feature_col, top)
        weights = _decayed_weights(counts, feature_col, [decay])
        overall = [
            row.label
            for row in _popularity(weights)
            .orderBy(desc("popularity"), "label")
            .take(top)
        ]
        return cls(
            feature_col,
            top,
            decay,
            staged(_top_labels(weights, feature_col, top).drop("decay")),
            overall,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with up to ``top`` distinct labels, most likely first."""
        overall = array(*map(lit, self.overall)).cast("array<long>")
        predictions = F.slice(
            array_union(coalesce("labels", overall), overall), 1, self.top
        )
        return df.join(self.per_value, self.feature, "left").select(
            *df.columns, predictions.alias(output_col)
        )


def _decayed_weights(
    counts: DataFrame, feature_col: str, decays: Sequence[float]
) -> DataFrame:
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    weight = (col("count") * F.pow("decay", "age")).cast("decimal(28, 9)")
    decayed = counts.withColumn("decay", explode(lit(list(decays))))
    return decayed.groupBy("decay", feature_col, "label").agg(
        F.sum(weight).alias("weight")
    )


def _popularity(weights: DataFrame) -> DataFrame:
    return weights.groupBy("decay", "label").agg(F.sum("weight").alias("popularity"))


def _top_labels(weights: DataFrame, feature_col: str, top: int) -> DataFrame:
    scored = weights.filter(col(feature_col).isNotNull()).join(
        _popularity(weights), ["decay", "label"]
    )
    rank_window = Window.partitionBy("decay", feature_col).orderBy(
        desc("weight"), desc("popularity"), "label"
    )
    top_ranked = scored.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top
    )
    labels = sort_array(collect_list(struct("rank", "label")))["label"]
    return top_ranked.groupBy("decay", feature_col).agg(labels.alias("labels"))


def _select_decay(counts: DataFrame, feature_col: str, top: int) -> float:
    """Return the decay that best predicts the held-out last year, or the fallback if the gain is within noise."""
    candidates = _top_labels(
        _decayed_weights(counts.filter(col("age") > 0), feature_col, DECAYS),
        feature_col,
        top,
    )
    correct = (
        counts.filter(col("age") == 0)
        .join(candidates, feature_col)
        .filter(array_contains("labels", col("label")))
    )
    hits = dict.fromkeys(DECAYS, 0) | dict(
        correct.groupBy("decay").sum("count").collect()
    )
    best_decay = max(DECAYS, key=hits.get)
    return (
        best_decay
        if hits[best_decay] - hits[DECAYS[0]] > math.sqrt(hits[best_decay])
        else DECAYS[0]
    )

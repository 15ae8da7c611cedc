"""Unsupervised record linkage: estimate the probability that two records with similar names are the same person.

This is the Fellegi-Sunter model (1969), fitted by expectation-maximisation (EM). Candidate pairs are a
mixture of matches and non-matches, which agree on department, job and date at different rates. Fitting
needs only the number of pairs per agreement pattern, and there are just a few dozen patterns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

# Prior probability of each comparison level for matches (m, first row) and non-matches (u, second row).
# These initialise EM and dominate when there are few pairs. Level 0 is the strongest agreement.
_PRIORS = {
    "department_level": [[0.85, 0.15], [0.02, 0.98]],
    "job_level": [[0.85, 0.15], [0.01, 0.99]],
    "date_level": [[0.5, 0.3, 0.15, 0.05], [0.001, 0.009, 0.04, 0.95]],
}
_PRIOR_WEIGHT = 20
_NAME_LEVELS = 2
_EM_ITERATIONS = 200


def with_match_probability(pairs: DataFrame) -> DataFrame:
    """Fit the model to the pairs and add each pair's ``probability`` of being a true match.

    ``name_level`` is 0 for the same name and 1 for a misspelt one. Misspelt names are assumed to have been
    blocked on department or job, so they are excluded when estimating the agreement rates.
    """
    level_columns = ["name_level", *_PRIORS]
    counts = np.zeros([_NAME_LEVELS, *[len(rates[0]) for rates in _PRIORS.values()]])
    for *pattern, count in pairs.groupBy(*level_columns).count().collect():
        counts[tuple(pattern)] = count

    pattern_index = lit(0)
    for column, num_levels in zip(level_columns, counts.shape):
        pattern_index = pattern_index * num_levels + col(column)
    return pairs.withColumn(
        "probability", get(lit(_fit(counts).ravel().tolist()), pattern_index)
    )


def _fit(counts: np.ndarray) -> np.ndarray:
    """Run EM and return each pattern's match probability. The einsum axes are class, name, department, job and time."""
    priors = [np.array(rates) for rates in _PRIORS.values()]
    rates, class_sizes = priors, np.ones((2, _NAME_LEVELS))
    is_observable = np.ones_like(counts)
    is_observable[1, 1, 1] = 0
    for _ in range(_EM_ITERATIONS):
        likelihood = np.einsum("cd,cj,ct->cdjt", *rates)
        observable_fraction = np.einsum("cdjt,ndjt->cn", likelihood, is_observable)
        joint = np.einsum(
            "cn,cdjt->cndjt", class_sizes / observable_fraction, likelihood
        )
        posterior = joint / joint.sum(axis=0)

        expected_counts = posterior * counts
        class_sizes = np.einsum("cndjt->cn", expected_counts) + 1
        level_counts = [
            np.einsum(f"cdjt->c{axis}", expected_counts[:, 0]) for axis in "djt"
        ]
        smoothed = [
            count + _PRIOR_WEIGHT * prior for count, prior in zip(level_counts, priors)
        ]
        rates = [count / count.sum(axis=1, keepdims=True) for count in smoothed]
    return posterior[0]

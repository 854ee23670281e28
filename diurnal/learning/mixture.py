"""Soft clustering with one diagonal-covariance Gaussian mixture per month, fitted by expectation-maximization (EM).

Each mixture is initialized from the month's k-means clusters. EM never decreases the likelihood, so the mixture
fits the profiles at least as well as those clusters do.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from diurnal.functions.exact import FIXED_POINT_SCALE
from diurnal.functions.vectors import to_unscaled_cost
from diurnal.learning.matrices import (
    approx_count_distinct_vectors,
    sum_by_month,
    with_array_by_month,
)
from diurnal.operators.kmeans import (
    DEFAULT_OPTIONS,
    KMeansOptions,
    refine_clustering,
    start,
)
from diurnal.operators.points import Points
from diurnal.operators.tuning import compute_run_costs
from diurnal.weather import PROFILE_KEY

MIN_VARIANCE = 0.01
# Initial effective size of an empty cluster, and the size below which a component's mean and variance are not updated.
EPSILON = 1e-9

COMPONENT_SCHEMA = """month int, component_id int, n_stations bigint, weight double,
    means array<double>, variances array<double>, log_likelihood double"""


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture for one month, with one component per row in descending order of weight."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(
        cls, sizes: np.ndarray, means: np.ndarray, variances: np.ndarray
    ) -> "Mixture":
        sizes = np.maximum(sizes, EPSILON)
        order = np.argsort(-sizes, kind="stable")
        return cls(
            sizes[order] / sizes.sum(),
            means[order],
            np.maximum(variances[order], MIN_VARIANCE),
        )

    def explain(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each profile's responsibilities (component membership probabilities) and log density."""
        deviations = values[:, None, :] - self.means
        log_joint = (
            np.log(self.weights)
            - (
                deviations**2 / self.variances + np.log(2 * np.pi * self.variances)
            ).sum(axis=2)
            / 2
        )
        log_density = np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        return np.exp(log_joint - log_density), log_density

    def expect(self, values: np.ndarray) -> np.ndarray:
        """E-step: return per-component responsibility-weighted sums of 1, log density, deviations and their squares."""
        responsibilities, log_density = self.explain(values)
        ones = np.ones_like(log_density)
        terms = (
            np.hstack([ones, log_density, values - mean, (values - mean) ** 2])
            for mean in self.means
        )
        return np.array(
            [resp @ term for resp, term in zip(responsibilities.T, terms, strict=True)]
        )

    def maximize(self, stats: np.ndarray) -> "Mixture":
        """M-step: return the mixture that best fits the sufficient statistics from `expect`."""
        sizes = stats[:, :1]
        mean_shift, second_moment = np.hsplit(
            stats[:, 2:] / np.maximum(sizes, EPSILON), 2
        )
        is_active = sizes > EPSILON
        means = np.where(is_active, self.means + mean_shift, self.means)
        return Mixture.of(
            sizes.ravel(),
            means,
            np.where(is_active, second_moment - mean_shift**2, self.variances),
        )


class MixtureFit(NamedTuple):
    """`components` has `COMPONENT_SCHEMA`; `memberships` has `month, station_id, probabilities`."""

    components: DataFrame
    memberships: DataFrame


def fit_mixtures(
    profiles: DataFrame,
    options: KMeansOptions = DEFAULT_OPTIONS,
    max_iterations: int = 20,
    tolerance: float = 0.01,
) -> MixtureFit:
    """Fit `options.k` components to each month that has at least that many distinct complete profiles.

    Stops early once no month's mean log-likelihood improves by more than `tolerance`.
    """
    points = Points.of_profiles(profiles)
    models = _init_from_kmeans(points, options)
    training_df = points.frame.where(col("month").isin(list(models)))
    stats = _run_e_step(training_df, models)
    for _ in range(max_iterations):
        models = {
            month: model.maximize(stats[month]) for month, model in models.items()
        }
        prev_stats, stats = stats, _run_e_step(training_df, models)
        if all(
            _mean_log_likelihood(stats[month]) - _mean_log_likelihood(prev_stats[month])
            <= tolerance
            for month in models
        ):
            break

    components = [
        (
            month,
            component_id,
            round(stats[month][:, 0].sum()),
            *component,
            _mean_log_likelihood(stats[month]),
        )
        for month, model in sorted(models.items())
        for component_id, component in enumerate(
            zip(
                model.weights.tolist(),
                model.means.tolist(),
                model.variances.tolist(),
                strict=True,
            ),
            start=1,
        )
    ]
    memberships = with_array_by_month(
        training_df,
        "probabilities",
        lambda month, values: models[month].explain(values)[0],
    )
    return MixtureFit(
        profiles.sparkSession.createDataFrame(components, COMPONENT_SCHEMA),
        memberships.select(*PROFILE_KEY, "probabilities"),
    )


def _init_from_kmeans(points: Points, options: KMeansOptions) -> dict[int, Mixture]:
    """Initialize mixtures from k-means: weights from cluster sizes, variances from the month's mean squared error.

    Only the model is collected to the driver, which is at most twelve rows.
    """
    clustering = refine_clustering(points, start(points, options), options.steps)
    eligible_months = (
        points.frame.groupBy("month")
        .agg(approx_count_distinct_vectors().alias("n"))
        .where(col("n") >= options.k)
    )
    clusters_df = clustering.centroids.lookup.attach(
        compute_run_costs(clustering).join(eligible_months, "month", "left_semi")
    )
    summaries = clusters_df.select(
        "month",
        "clusters.n_members",
        "clusters.vector",
        to_unscaled_cost(col("exact_cost")),
    )
    models = {}
    for month, sizes, centroids, cost in summaries.collect():
        means = np.array(centroids) / FIXED_POINT_SCALE
        models[month] = Mixture.of(
            np.array(sizes),
            means,
            np.full(means.shape, cost / sum(sizes) / means.shape[1]),
        )
    return models


def _run_e_step(points: DataFrame, models: dict[int, Mixture]) -> dict[int, np.ndarray]:
    return sum_by_month(points, lambda month, values: models[month].expect(values))


def _mean_log_likelihood(stats: np.ndarray) -> float:
    return float(stats[:, 1].sum() / stats[:, 0].sum())

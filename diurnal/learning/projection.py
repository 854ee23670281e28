"""Principal component analysis (PCA) of each month's station profiles."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from diurnal.functions.exact import FIXED_POINT_SCALE
from diurnal.functions.vectors import approx_mean_vector
from diurnal.learning.matrices import (
    gram_matrix,
    approx_count_distinct_vectors,
    sum_by_month,
    with_array_by_month,
)
from diurnal.operators.points import Points
from diurnal.weather import PROFILE_KEY, PROFILE_WIDTH

DIRECTION_SCHEMA = "month int, component int, variance double, variance_share double, loadings array<double>"


class Projection(NamedTuple):
    """`directions` has `DIRECTION_SCHEMA`; `coordinates` has `month, station_id, coordinates`."""

    directions: DataFrame
    coordinates: DataFrame


def principal_components(profiles: DataFrame, n_components: int = 3) -> Projection:
    """Compute the leading eigenvectors of the sample covariance of each month's complete, unscaled profiles.

    Months with at most `n_components` distinct profiles are skipped. Values are centred on the month's
    approximate mean before products are summed, which keeps the result numerically stable far from zero.
    """
    points = Points.of_profiles(profiles).frame
    month_stats = points.groupBy("month").agg(
        approx_mean_vector("vector", PROFILE_WIDTH).alias("origin"),
        approx_count_distinct_vectors().alias("n"),
    )
    origins = {
        row.month: np.array(row.origin) / FIXED_POINT_SCALE
        for row in month_stats.where(col("n") > n_components).collect()
    }
    eligible_df = points.where(col("month").isin(list(origins)))

    rows, means, axes = [], {}, {}
    for month, gram in sum_by_month(
        eligible_df, lambda month, values: gram_matrix(values - origins[month])
    ).items():
        count, totals = gram[-1, -1], gram[-1, :-1]
        covariance = (gram[:-1, :-1] - np.outer(totals, totals) / count) / (count - 1)
        variances, axes[month] = _top_eigenpairs(covariance, n_components)
        means[month] = origins[month] + totals / count
        for i, variance in enumerate(variances.tolist()):
            rows.append(
                (
                    month,
                    i + 1,
                    variance,
                    variance / float(covariance.trace()),
                    axes[month][i].tolist(),
                )
            )

    projected_df = with_array_by_month(
        eligible_df,
        "coordinates",
        lambda month, values: (values - means[month]) @ axes[month].T,
    )
    directions = profiles.sparkSession.createDataFrame(rows, DIRECTION_SCHEMA)
    return Projection(directions, projected_df.select(*PROFILE_KEY, "coordinates"))


def _top_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvalues and their eigenvectors as rows, each with its largest-magnitude entry positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:count]
    signs = np.sign(axes[np.arange(count), np.abs(axes).argmax(axis=1)])
    return np.maximum(eigenvalues[::-1][:count], 0), axes * signs[:, None]

"""Impute a profile's missing section from the other three, using a linear regression per month."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    element_at,
    lit,
    posexplode,
    size,
    when,
    zip_with,
)

from diurnal.functions.exact import to_units
from diurnal.functions.vectors import from_vector
from diurnal.learning.matrices import gram_matrix, sum_by_month, with_array_by_month
from diurnal.operators.points import Points
from diurnal.weather import (
    MAX_VALUE,
    MEASURES,
    MONTHS,
    PROFILE_KEY,
    PROFILE_WIDTH,
    SECTIONS,
    VALUE_TYPE,
)

# Weight, in profiles, of the full-year prior added to each month. It stabilizes months with little data.
PRIOR_PROFILE_COUNT = 30
# Regularization strength. Coefficients shrink toward the unweighted mean of the other three sections.
RIDGE_PENALTY = 1.0
# Squared Mahalanobis distance cutoff for training data. One in ten million normally distributed profiles exceeds it.
OUTLIER_DISTANCE = 56
# Estimates are clipped to this many standard deviations from the mean, even for extreme inputs.
MAX_STANDARD_DEVIATIONS = 6

_SECTION_INDEX = np.arange(PROFILE_WIDTH) // len(MEASURES)
_MEASURE_INDEX = np.arange(PROFILE_WIDTH) % len(MEASURES)
_EMPTY_GRAM_MATRIX = np.zeros((PROFILE_WIDTH + 1, PROFILE_WIDTH + 1))


@dataclass(frozen=True)
class SectionModel:
    """Per-month coefficient matrices that map a profile and a trailing intercept term to twelve estimates.

    Coefficients within a feature's own section are zero, so no estimate depends on the values it replaces.
    """

    coefficients: dict[int, np.ndarray]
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame) -> "SectionModel":
        """Train on rows with `month` and a complete `vector` in two passes: one to detect outliers, one to fit."""
        mean, covariance = _mean_and_covariance(
            sum_by_month(points, lambda _, values: gram_matrix(values))
        )
        precision = np.linalg.pinv(
            covariance + RIDGE_PENALTY * np.eye(PROFILE_WIDTH), hermitian=True
        )

        def compute_inlier_gram(_: int, values: np.ndarray) -> np.ndarray:
            centered = values - mean
            return gram_matrix(
                values[
                    ((centered @ precision) * centered).sum(axis=1) <= OUTLIER_DISTANCE
                ]
            )

        monthly_grams = sum_by_month(points, compute_inlier_gram)
        yearly_gram = sum(monthly_grams.values(), _EMPTY_GRAM_MATRIX)
        prior_gram = (
            yearly_gram
            * PRIOR_PROFILE_COUNT
            / max(yearly_gram[-1, -1], PRIOR_PROFILE_COUNT)
        )
        mean, covariance = _mean_and_covariance(monthly_grams)
        has_enough_data = yearly_gram[-1, -1] >= PRIOR_PROFILE_COUNT
        max_deviation = (
            MAX_STANDARD_DEVIATIONS * np.sqrt(np.abs(covariance.diagonal()))
            if has_enough_data
            else np.inf
        )
        lowest, highest = np.clip(
            [mean - max_deviation, mean + max_deviation], -MAX_VALUE, MAX_VALUE
        )
        return cls(
            {
                month: _solve_coefficients(
                    monthly_grams.get(month, _EMPTY_GRAM_MATRIX) + prior_gram
                )
                for month in MONTHS
            },
            lowest,
            highest,
        )

    def with_estimates(self, points: DataFrame) -> DataFrame:
        """Add twelve `estimates`. A section's estimates are valid only if the other three sections are present."""

        def predict(month: int, values: np.ndarray) -> np.ndarray:
            matrix = self.coefficients[month]
            return np.clip(
                np.nan_to_num(values) @ matrix[:-1] + matrix[-1],
                self.lowest,
                self.highest,
            ).round(4)

        return with_array_by_month(points, "estimates", predict)


def estimate_sections(profiles: DataFrame, held_out: Column) -> DataFrame:
    """Return `month, station_id, section, actual, predicted` from a model trained without the `held_out` profiles.

    A profile missing exactly one section gets a row for that section, with a null `actual`. A complete held-out
    profile gets one row per section, for evaluating the estimates.
    """
    points = Points.of(
        profiles.select(
            *PROFILE_KEY, "features", "is_complete", held_out.alias("held_out")
        )
    ).frame
    model = SectionModel.fit(points.where("is_complete AND NOT held_out"))
    section_width = len(MEASURES)
    to_predict_df = points.where(
        (col("is_complete") & col("held_out")) | _lacks_one_section()
    )
    sections_df = model.with_estimates(to_predict_df).select(
        "*", posexplode(lit(list(SECTIONS))).alias("place", "section")
    )
    section_start = col("place") * section_width + 1
    return sections_df.where(
        col("is_complete") | element_at("vector", section_start).isNull()
    ).select(
        *PROFILE_KEY,
        "section",
        when(
            col("is_complete"),
            from_vector(F.slice("vector", section_start, section_width)),
        ).alias("actual"),
        F.slice("estimates", section_start, section_width).alias("predicted"),
    )


def impute_missing_sections(profiles: DataFrame) -> DataFrame:
    """Impute the profiles missing exactly one section and union them with the complete profiles, for clustering.

    The result has `month, station_id`, a `vector` without nulls, and `is_estimated`.
    """
    points = Points.of(profiles.select(*PROFILE_KEY, "features", "is_complete")).frame
    complete_df = points.where("is_complete")
    estimated_df = SectionModel.fit(complete_df).with_estimates(
        points.where(_lacks_one_section())
    )
    imputed_vector = zip_with(
        "vector",
        "estimates",
        lambda actual, estimate: coalesce(actual, to_units(estimate.cast(VALUE_TYPE))),
    )
    combined_df = complete_df.unionByName(
        estimated_df.withColumn("vector", imputed_vector).drop("estimates")
    )
    return combined_df.select(
        *PROFILE_KEY, "vector", (~col("is_complete")).alias("is_estimated")
    )


def _lacks_one_section() -> Column:
    return size(array_compact("vector")) == PROFILE_WIDTH - len(MEASURES)


def _mean_and_covariance(
    monthly_grams: dict[int, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    yearly_gram = sum(monthly_grams.values(), _EMPTY_GRAM_MATRIX)
    moments = yearly_gram / max(yearly_gram[-1, -1], 1)
    mean = moments[-1, :-1]
    return mean, moments[:-1, :-1] - np.outer(mean, mean)


def _solve_coefficients(gram: np.ndarray) -> np.ndarray:
    coefficients = np.zeros((PROFILE_WIDTH + 1, PROFILE_WIDTH))
    prior_coefficients = np.vstack(
        [
            np.equal.outer(_MEASURE_INDEX, _MEASURE_INDEX) / (len(SECTIONS) - 1),
            np.zeros(PROFILE_WIDTH),
        ]
    )
    for section in range(len(SECTIONS)):
        targets = np.flatnonzero(_SECTION_INDEX == section)
        inputs = np.append(np.flatnonzero(_SECTION_INDEX != section), PROFILE_WIDTH)
        block = np.ix_(inputs, targets)
        regularized_gram = gram[np.ix_(inputs, inputs)] + RIDGE_PENALTY * np.eye(
            len(inputs)
        )
        coefficients[block] = np.linalg.lstsq(
            regularized_gram, gram[block] + RIDGE_PENALTY * prior_coefficients[block]
        )[0]
    return coefficients

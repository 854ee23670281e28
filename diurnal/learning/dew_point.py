"""Dew point estimation from the other fields of a reading.

The estimate is the baseline dew point for the station and time, plus a slope times the temperature anomaly.
Baselines are fitted hierarchically: first network-wide by month and section, then by station, by station and
month, and by station and section. Each level corrects the residuals of the previous levels, shrunk toward zero
according to its sample size, so a level with no data has no effect.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from diurnal.lookup import Lookup
from diurnal.operators.observations import filter_valid_dates
from diurnal.scratch import materialize_with_metrics
from diurnal.weather import SECTION_KEY

# Maximum plausible absolute air temperature in Fahrenheit. Spikes and sentinels beyond it are excluded from training.
MAX_PLAUSIBLE_DEGREES = 140
# Number of readings at which a level's correction gets half weight.
SHRINKAGE_PRIOR_READINGS = 3

NETWORK_LEVEL = ("month", "section")
STATION_LEVELS = (("station_id",), ("station_id", "month"), ("station_id", "section"))


@dataclass(frozen=True)
class DewPointModel:
    """Network-wide mean `temperature` and `dew_point`, the regression `slope`, and per-level corrections to both."""

    temperature: float
    dew_point: float
    slope: float
    levels: tuple[Lookup, ...]

    @classmethod
    def fit(cls, observations: DataFrame) -> "DewPointModel":
        """Fit the model in a single scan. All levels are derived from aggregates per station, month and section."""
        plausible_df = observations.where(
            f"greatest(abs(temperature), abs(dew_point)) <= {MAX_PLAUSIBLE_DEGREES}"
        )
        readings = plausible_df.dropna(subset=["temperature", "dew_point"]).selectExpr(
            *SECTION_KEY, "double(temperature) AS t", "double(dew_point) AS d"
        )
        agg_exprs = (
            "count(*) AS n",
            "avg(t) AS t",
            "avg(d) AS d",
            "var_pop(t) AS tt",
            "covar_pop(t, d) AS td",
        )
        section_stats, global_stats = materialize_with_metrics(
            readings.groupBy(*SECTION_KEY).agg(*map(expr, agg_exprs)),
            temperature=expr("coalesce(sum(n * t) / sum(n), 0)"),
            dew_point=expr("coalesce(sum(n * d) / sum(n), 0)"),
            slope=expr("coalesce(try_divide(sum(n * td), sum(n * tt)), 1)"),
        )
        model = cls(**global_stats, levels=())
        for keys in (NETWORK_LEVEL, *STATION_LEVELS):
            correction_exprs = (
                "sum(n) AS _n",
                f"sum(n * (t - _usual_t)) / (sum(n) + {SHRINKAGE_PRIOR_READINGS}) AS _t",
                f"sum(n * (d - _usual_d)) / (sum(n) + {SHRINKAGE_PRIOR_READINGS}) AS _d",
            )
            level_df = (
                model._with_usual(section_stats)
                .groupBy(*keys)
                .agg(*map(expr, correction_exprs))
            )
            model = replace(
                model, levels=(*model.levels, Lookup.of(level_df, keys, demand="_n"))
            )
        return model

    def with_estimate(self, observations: DataFrame) -> DataFrame:
        """Add `predicted_dew_point` to observations that have a temperature.

        For an unseen station, a temperature anomaly reflects the location more than the weather, so a slope of 1
        is used to preserve the network's baseline spread between temperature and dew point.
        """
        anomaly_sql = f"if(abs(temperature) <= {MAX_PLAUSIBLE_DEGREES}, temperature - _usual_t, 0)"
        estimate = col("_usual_d") + when(col("_known"), self.slope).otherwise(
            1
        ) * expr(anomaly_sql)
        prediction = F.round(estimate, 4).alias("predicted_dew_point")
        return self._with_usual(observations).select(*observations.columns, prediction)

    def _with_usual(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {
                "_usual_t": lit(self.temperature),
                "_usual_d": lit(self.dew_point),
                "_known": lit(False),
            }
        )
        for level in self.levels:
            updates = {
                "_usual_t": "_usual_t + coalesce(_t, 0)",
                "_usual_d": "_usual_d + coalesce(_d, 0)",
            }
            if "station_id" in level.keys:
                updates["_known"] = "_known OR _n IS NOT NULL"
            joined_df = level.attach(df, "left").withColumns(
                {name: expr(sql) for name, sql in updates.items()}
            )
            df = joined_df.drop("_n", "_t", "_d")
        return df


def estimate_dew_points(observations: DataFrame, test_from_year: int) -> DataFrame:
    """Train on years before `test_from_year`, then predict missing dew points and all of those in the test years."""
    valid_df = filter_valid_dates(observations).where("temperature IS NOT NULL")
    is_training = (col("year") < test_from_year) & col("dew_point").isNotNull()
    return DewPointModel.fit(valid_df.where(is_training)).with_estimate(
        valid_df.where(~is_training)
    )

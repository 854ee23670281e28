"""Streaming alerts for temperatures that deviate from the baseline for their location and time."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from diurnal.lookup import Lookup
from diurnal.operators.climate import compute_departure
from diurnal.sources.feed import deduplicate_messages, label_messages
from diurnal.streaming.job import StreamJob, append_idempotent
from diurnal.weather import DEPARTURE_TYPE

ALERT_SCHEMA = f"""message_id bigint, station_id string, observed_at timestamp_ntz,
    temperature decimal(12,4), usual_temp decimal(12,4), departure {DEPARTURE_TYPE}"""


class DepartureAlerts(StreamJob):
    """Appends one alert per message more than `threshold` degrees from its baseline (see `build_baseline_lookup`)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        baseline: Lookup,
        threshold: Decimal | int = 20,
    ) -> None:
        super().__init__(spark, path)
        self.alerts = self._table("alerts", ALERT_SCHEMA)
        self.usual = baseline
        self.threshold = threshold

    def transform(self, stream_df: DataFrame) -> DataFrame:
        enriched_df = self.usual.attach(label_messages(stream_df)).withColumnRenamed(
            "avg_temp", "usual_temp"
        )
        temperature = col("temperature")
        baseline_temp = col("usual_temp")
        anomalies_df = enriched_df.where(
            F.abs(temperature - baseline_temp) > self.threshold
        )
        # Deduplicate after filtering so that the state store holds only the IDs of alerts.
        return deduplicate_messages(
            anomalies_df.withColumn(
                "departure", compute_departure(temperature, baseline_temp)
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(self.alerts, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

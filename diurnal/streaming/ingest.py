"""Streaming ingestion and parsing of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from diurnal.scratch import cached
from diurnal.sources.lines import (
    NUMBERED_LINE_SCHEMA,
    OBSERVATION_SCHEMA,
    PARSED_COLUMNS,
    to_valid_observations,
    select_malformed,
    to_raw_lines,
    parse_for_quarantine,
)
from diurnal.streaming.job import StreamJob, append_idempotent


class LineIngest(StreamJob):
    """Appends valid lines to `observations`, and malformed lines with their raw text and reject reason to `quarantine`.

    Input is Parquet with `NUMBERED_LINE_SCHEMA`, or text files if `plain_text` is set, in which case `line_id` is null.
    """

    def __init__(
        self, spark: SparkSession, path: str, plain_text: bool = False
    ) -> None:
        super().__init__(spark, path)
        self.plain_text = plain_text
        self.observations = self._table(
            "observations", f"line_id bigint, {OBSERVATION_SCHEMA}"
        )
        self.quarantine = self._table(
            "quarantine", f"{NUMBERED_LINE_SCHEMA}, reject_reason string"
        )

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        if self.plain_text:
            return to_raw_lines(reader.text(input_dir)).selectExpr(
                "bigint(NULL) AS line_id", "*"
            )
        return reader.schema(NUMBERED_LINE_SCHEMA).parquet(input_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_for_quarantine(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_idempotent(
                self.observations, to_valid_observations(batch_df), batch_id
            )
            append_idempotent(self.quarantine, select_malformed(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return the union of both tables: one row per line, with its parsed observation or its `reject_reason`."""
        combined_df = self.observations.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.select("line_id", *PARSED_COLUMNS)

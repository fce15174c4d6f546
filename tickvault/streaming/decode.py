"""Decode landed responses continuously.

Decoding is stateless, so the batch decoders apply unchanged to a streaming
DataFrame.  The Parquet file sink commits each micro-batch through its own
log, and progress is saved in the checkpoint folder: after a stop, a restart
neither loses nor repeats rows, whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickvault.schemas import RESPONSE_SCHEMA
from tickvault.sources.responses import decode_daily_bars, decode_range_bars


def read_response_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses landing as Parquet files in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _to_parquet(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool,
                name: str | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_dir)


def stream_decode_daily(responses: DataFrame, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Write the bars of usable daily responses to a Parquet sink as they land."""
    return _to_parquet(decode_daily_bars(responses), sink_dir, checkpoint_dir, available_now, name)


def stream_decode_range(responses: DataFrame, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Write the flattened bars of usable range responses to a Parquet sink."""
    return _to_parquet(decode_range_bars(responses), sink_dir, checkpoint_dir, available_now, name)

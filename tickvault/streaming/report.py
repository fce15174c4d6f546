"""The ingest report, maintained from streams of landed responses.

Per ``(run_id, symbol)`` the streaming aggregation keeps counts, whether any
response was usable, and the reason of the latest response, so a pair first
reported as ``error`` becomes ``fetched`` when a usable retry lands.  Each
micro-batch's changed pairs are appended to a stored table tagged with
the batch id (a replayed batch is skipped); readers take the newest row per
pair.  State grows with the number of pairs, not with the responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.operators.clean import latest_per_key
from tickvault.sources.responses import decode_responses, response_outcomes
from tickvault.sources.store import StoredTable, progress

REPORT_COLUMNS = ["run_id", "symbol", "job", "responses", "outcome", "bars", "zero_close_bars"]
STREAM = "report"


def pair_state(outcomes: DataFrame) -> DataFrame:
    """The per-pair running aggregates (a stateful aggregation on a stream)."""
    return outcomes.groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(F.col("usable").cast("int")).alias("any_usable"),
        F.max_by(F.col("reason"), F.struct("fetched_at", "response_id")).alias("latest_reason"),
        F.sum("bars").alias("bars"),
        F.sum("zero_close_bars").alias("zero_close_bars"),
    )


def stream_ingest_report(daily: DataFrame, ranged: DataFrame, fetch_runs: DataFrame,
                         table: StoredTable, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` (read it with :func:`read_report`) up to date."""
    state = pair_state(response_outcomes(decode_responses(daily, ranged)))
    runs = fetch_runs.select("run_id", "job")

    def upsert(changed: DataFrame, batch_id: int) -> None:
        if table.applied(STREAM, batch_id):
            return
        rows = changed.join(runs, "run_id", "left").select(
            "run_id", "symbol", "job", "responses",
            F.when(F.col("any_usable") == 1, F.lit("fetched")).otherwise(F.col("latest_reason"))
            .alias("outcome"),
            "bars", "zero_close_bars", F.lit(batch_id).cast("long").alias("batch_id"))
        table.append(rows, progress(STREAM, batch_id))

    writer = (state.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_report(table: StoredTable) -> DataFrame:
    """The report: the newest row of each pair."""
    return latest_per_key(table.read(), ("run_id", "symbol"), "batch_id").select(*REPORT_COLUMNS)

"""Bronze, Silver and Gold kept current from a stream of daily responses.

``stream_bronze_merge`` merges each micro-batch's decoded bars into the
Bronze table insert-only (runs inside a batch in start order, as the batch
job does).  ``stream_gold_indicators`` lands every decoded bar into Bronze
and then brings Gold up to date: a bar at the end of its symbol's series
continues from the last Gold row, and a late bar has the symbol computed anew
over its full history, since it changes all later indicators.  Gold is
partitioned by a hash bucket of the symbol, and Spark overwrites only the
partitions of the symbols that a micro-batch touched.

Both note the last applied micro-batch with the table they write, and a batch
replayed after a failure is skipped.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.operators.clean import silver_bars
from tickvault.operators.indicators import extend_gold, gold_indicators
from tickvault.operators.merge import apply_runs
from tickvault.plans.jobs import append_bronze
from tickvault.schemas import BRONZE_COLUMNS, GOLD_COLUMNS
from tickvault.sources.responses import batch_of, decode_daily_bars, decode_responses
from tickvault.sources.store import StoredTable, TableStore, progress

#: Bronze rows to a bucket of Gold, when the buckets are laid out.
ROWS_PER_BUCKET = 5_000_000
GOLD_STREAM = "gold"
BUCKET = "bucket"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def stream_bronze_merge(responses: DataFrame, fetch_runs: DataFrame, bronze: StoredTable,
                        checkpoint_dir: str, available_now: bool = True,
                        stream: str = "daily") -> StreamingQuery:
    """Insert-only merge of each micro-batch's daily bars into ``bronze``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        if bronze.applied(stream, batch_id):
            return
        with bronze.store.staged(batch_of(fetch_runs, decode_responses(batch), keep_run=True)) as bars:
            _, rows = apply_runs(bronze.rows(), bars, compacting_jobs=())
            append_bronze(bronze, rows, progress(stream, batch_id))

    writer = responses.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def _bucket_of_symbol(buckets: int) -> str:
    return f"CAST(pmod(xxhash64(symbol), {buckets}) AS INT)"


def refresh_gold(bronze: DataFrame, gold: StoredTable, bars: DataFrame, batch_id: int,
                 clock: dt.datetime | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Bring Gold up to date with new ``bars``, which Bronze holds already, and overwrite the
    buckets that their symbols hash to.

    Bars that follow the last row of their symbol extend its series; when all do, they are only
    added. A symbol with a bar before that, or a new one, is computed anew over its full history. The number of buckets is set from
    Bronze's size when Gold has no buckets yet: at the start, or after another job replaced the
    table. All rows are then laid out anew.
    """
    count = int(gold.properties().get("buckets", 0))
    laid_out = count > 0
    count = count or max(1, math.ceil(bronze.count() / rows_per_bucket))
    done = progress(GOLD_STREAM, batch_id)
    touched = bars.select("symbol").distinct()
    if not gold.exists():
        fresh = gold_indicators(silver_bars(bronze, clock)).select(*GOLD_COLUMNS)
        return gold.replace(fresh, partition_by={BUCKET: _bucket_of_symbol(count)}, properties={"buckets": count, **done})
    kept = gold.rows()
    if laid_out:
        # At most one number per bucket.
        buckets = touched.select(F.expr(_bucket_of_symbol(count)).alias(BUCKET)).distinct().collect()
        kept = kept.where(F.col(BUCKET).isin([r[BUCKET] for r in buckets]))
    kept = kept.select(*GOLD_COLUMNS)
    silver = silver_bars(bars, clock)
    ends = kept.groupBy("symbol").agg(F.max("date").alias("last"))
    ahead = silver.groupBy("symbol").agg(F.min("date").alias("first")).join(ends, "symbol").where("first > last")
    with gold.store.staged(ahead.select("symbol")) as ahead:
        renewed = touched.join(ahead, "symbol", "left_anti")
        anew = gold_indicators(silver_bars(bronze.join(renewed, "symbol", "left_semi"), clock)).select(*GOLD_COLUMNS)
        longer = extend_gold(kept.join(ahead, "symbol", "left_semi"), silver.join(ahead, "symbol", "left_semi"))
        if laid_out and not renewed.take(1):
            # A replay after a crash finds these bars in Gold and computes their symbols anew.
            return gold.append(longer, done)
        rows = kept.join(renewed, "symbol", "left_anti").unionByName(anew).unionByName(longer)
        if laid_out:
            gold.overwrite_partitions(rows, done)
        else:
            gold.replace(rows, partition_by={BUCKET: _bucket_of_symbol(count)}, properties={"buckets": count, **done})


def stream_gold_indicators(responses: DataFrame, store: TableStore, checkpoint_dir: str,
                           available_now: bool = True, clock: dt.datetime | None = None) -> StreamingQuery:
    """Land each micro-batch's daily bars (``ingested_at`` = ``fetched_at``)
    into the store's ``bronze`` table, then refresh ``gold`` for the symbols
    the batch touched."""
    bronze, gold = store.table("bronze"), store.table("gold")

    def land_and_refresh(batch: DataFrame, batch_id: int) -> None:
        if gold.applied(GOLD_STREAM, batch_id):
            return
        bars = decode_daily_bars(batch, carry=("fetched_at",)).withColumn("ingested_at", F.col("fetched_at"))
        with store.staged(bars.select(*BRONZE_COLUMNS)) as bars:
            if not bronze.applied(GOLD_STREAM, batch_id):
                append_bronze(bronze, bars, progress(GOLD_STREAM, batch_id))
            refresh_gold(bronze.read(), gold, bars, batch_id, clock)

    writer = responses.writeStream.foreachBatch(land_and_refresh).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def initialize_gold(store: TableStore, clock: dt.datetime | None = None,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Build the bucketed Gold from the whole Bronze table once."""
    bronze = store.table("bronze").read()
    refresh_gold(bronze, store.table("gold"), bronze, -1, clock, rows_per_bucket)

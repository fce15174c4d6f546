"""Batch jobs: ingest runs into Bronze, then rebuild and publish every layer.

Tables live in a :class:`~tickvault.sources.store.TableStore`.  Every publish
goes through write-audit-publish: the new rows are staged, the staged rows are
audited, and the live table is repointed only when every check passes.

Applied runs are recorded in a table of their own, so a job that stops part-way
resumes at the first run that is missing there.  A run applied again inserts
nothing new.  Bronze is stored by month once it has been compacted, so merging one
day reads one partition; until then existing data is read where it lies.
Silver, Gold and Signals are rebuilt in full from Bronze: a late
bar changes every later EMA of its symbol, so there is no safe partial update.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import audit as A
from tickvault.operators.clean import (compact_bronze, parse_bar_date, settle_keys, settled_bars, silver_bars,
                                      stamp_transformed)
from tickvault.operators.indicators import gold_indicators
from tickvault.operators.merge import MONTH, MONTH_OF_DATE, apply_runs, arriving_rows, merge_insert_only
from tickvault.operators.signals import signals_table, with_signals
from tickvault.plans.monitoring import revised_bars
from tickvault.plans.monitoring import settled_bars as close_first_bars
from tickvault.plans.serving import latest_date_snapshot
from tickvault.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS
from tickvault.sources.export import (INDICATOR_FACT, PRICE_FACT, SIGNAL_FACT, buckets_for, export_serving_table,
                                      fact_indicators, fact_prices, fact_signals)
from tickvault.sources.responses import batch_of, decode_responses, decoding_counts, report_of
from tickvault.sources.store import StoredTable, TableStore, run_entries

BRONZE, SILVER, GOLD, SIGNALS = "bronze", "silver", "gold", "signals"
#: Per run and requested symbol: fetched, or why it was skipped (appended per ingest).
INGEST_REPORT = "ingest_report"
#: The runs that Bronze holds.
APPLIED_RUNS = "applied_runs"
#: Every landed response with its bars or the reason why it gave none.
DECODED = "decoded_responses"

_RUN_COLUMNS = ("run_id", "job", "started_at")


@dataclass
class Sources:
    """The landed inputs: fetch runs, responses of both endpoints, and the universe."""

    fetch_runs: DataFrame
    daily_responses: DataFrame
    range_responses: DataFrame
    universe: DataFrame | None = None

    def expected_symbols(self) -> DataFrame:
        """Symbols expected in the published tables: the active universe."""
        return self.universe.where(F.col("active")).select("symbol")


@dataclass
class JobReport:
    """What a job did, for logs and callers."""

    stages: dict = field(default_factory=dict)

    def add(self, stage: str, **values):
        self.stages.setdefault(stage, {}).update(values)


def ensure_bronze(store: TableStore, initial_paths: Sequence[str] | None) -> None:
    """Create the Bronze table if it does not exist: from existing Parquet data, which is not
    copied before Bronze is first compacted, or empty."""
    table = store.table(BRONZE)
    if not table.exists():
        if initial_paths:
            table.link(initial_paths)
        else:
            replace_bronze(table, store.spark.createDataFrame([], BRONZE_SCHEMA))


def replace_bronze(table: StoredTable, rows: DataFrame, dealt: bool = False) -> None:
    """Publish ``rows`` as Bronze, partitioned by the month of the date text. ``dealt`` says that
    they lie together by date already."""
    table.replace(rows.select(*BRONZE_COLUMNS), partition_by={MONTH: MONTH_OF_DATE}, dealt=dealt)


def bronze_by_month(table: StoredTable) -> DataFrame:
    """Bronze with its partition column, laid out by month first if it isn't yet."""
    if MONTH not in table.rows().columns:
        replace_bronze(table, table.read())
    return table.rows()


def append_bronze(table: StoredTable, rows: DataFrame, properties: dict | None = None) -> int:
    """Add rows to Bronze; returns their number."""
    with table.store.staged(rows.select(*BRONZE_COLUMNS)) as added:
        table.append(added, properties)
        return added.count()


def applied_runs(store: TableStore) -> DataFrame | None:
    """The runs that Bronze holds, or None before the first one."""
    table = store.table(APPLIED_RUNS)
    return table.read() if table.exists() else None


def pending_runs(store: TableStore, runs: DataFrame) -> DataFrame:
    """Runs that Bronze does not hold yet."""
    todo, applied = runs.select(*_RUN_COLUMNS), applied_runs(store)
    return todo if applied is None else todo.join(applied.select("run_id"), "run_id", "left_anti")


def ingest_runs(spark: SparkSession, store: TableStore, sources: Sources, runs: DataFrame,
                report: JobReport | None = None, runs_per_commit: int | None = None,
                max_runs: int | None = None, require_bars: bool = False) -> JobReport:
    """Apply the given fetch runs to Bronze in start order, skipping applied ones.

    Each step applies a group of consecutive runs at once (all pending runs
    by default) with :func:`~tickvault.operators.merge.apply_runs` and records
    them as applied.  The runs of a group are a stored table that the
    responses are joined with, so their number is not bound by the driver.
    The group's per-symbol outcomes are appended to the store's
    ``ingest_report`` table.  A backfill run without bars has failed: it
    changes nothing, is counted in the report as ``failed_runs`` and stays
    pending, so that responses landing later are applied by the next call.
    With ``require_bars`` an empty batch raises before anything is written.
    ``max_runs`` stops after that many runs (a controlled stop; rerunning
    resumes).
    """
    report = report or JobReport()
    order = F.struct("started_at", "run_id")
    todo, taken = pending_runs(store, runs), 0
    while max_runs is None or taken < max_runs:
        sizes = [n for n in (runs_per_commit, max_runs and max_runs - taken) if n is not None]
        group = todo.orderBy("started_at", "run_id").limit(min(sizes)) if sizes else todo
        with store.staged(group) as group:
            found = group.agg(F.count("*").alias("runs"), F.max(order).alias("last")).first()
            if found["runs"]:
                report.add(f"runs_{taken}", runs=found["runs"],
                           **_apply_group(store, sources, group, require_bars))
        taken += found["runs"]
        if not sizes or found["runs"] < min(sizes):
            break
        last = F.struct(F.lit(found["last"]["started_at"]).alias("started_at"),
                        F.lit(found["last"]["run_id"]).alias("run_id"))
        todo = todo.where(order > last)
    report.add("ingest", runs_pending=taken)
    return report


def _apply_group(store: TableStore, sources: Sources, group: DataFrame, require_bars: bool) -> dict:
    """Apply one group of runs; returns what it did, for the job's report."""
    bronze = store.table(BRONZE)
    is_daily = F.col("job") == "daily"
    daily = _responses_of(sources.daily_responses, group.where(is_daily))
    ranged = _responses_of(sources.range_responses, group.where(~is_daily))
    # The responses are decoded once; the batch and the report both come from the stored result.
    with store.staged(decode_responses(daily, ranged)) as decoded:
        batch = batch_of(group, decoded, keep_run=True)
        batch_rows = batch.count()
        if require_bars and not batch_rows:
            raise RuntimeError("the runs hold no bars; Bronze unchanged")
        with_bars = batch.select("run_id").distinct()
        done = group.where(is_daily).select("run_id").unionByName(
            group.where(~is_daily).select("run_id").join(with_bars, "run_id", "left_semi"))
        outcomes = _report_outcomes(store, group.join(done, "run_id", "left_semi"), decoded)
        failed = group.where(~is_daily).join(with_bars, "run_id", "left_anti").count()
        mode, inserted = "none", 0
        if batch_rows:
            target = bronze.rows()
            with store.staged(arriving_rows(target, batch)) as new:
                mode, rows = apply_runs(target, batch, arriving=new)
                inserted = new.count()
                if mode == "append":
                    bronze.append(rows)
                else:
                    replace_bronze(bronze, rows, dealt=True)
        if done.take(1):
            store.table(APPLIED_RUNS).append(run_entries(done, mode))
    return {"mode": mode, **outcomes, "batch_rows": batch_rows, "rows_inserted": inserted, "failed_runs": failed}


def merge_batch(store: TableStore, batch: DataFrame) -> dict:
    """Insert the batch rows whose key Bronze lacks; returns the batch's rows and the rows
    inserted, which the table's properties hold too."""
    bronze = store.table(BRONZE)
    with store.staged(batch.select(*BRONZE_COLUMNS)) as batch:
        counts = {"batch_rows": batch.count()}
        counts["rows_inserted"] = append_bronze(bronze, merge_insert_only(bronze_by_month(bronze), batch))
    bronze.note(counts)
    return counts


def decode_job(store: TableStore, daily: DataFrame | None = None, ranged: DataFrame | None = None,
               report: JobReport | None = None) -> DataFrame:
    """Decode the landed responses once and store them, the rejected ones with their reason.

    The report counts responses, rejected responses and bars for each endpoint.
    """
    report = report or JobReport()
    table = store.table(DECODED)
    table.replace(decode_responses(daily, ranged))
    for row in decoding_counts(table.read()).collect():
        report.add(f"decode_{row['endpoint']}", responses=row["responses"], rejected=row["rejected"], bars=row["bars"])
    return table.read()


def _report_outcomes(store: TableStore, group: DataFrame, decoded: DataFrame) -> dict:
    """Append the runs' per-symbol outcomes to the ingest report and count them.

    Failed runs are left for the attempt that finds bars. Runs that the report holds from an attempt that stopped later are not appended again.
    """
    table = store.table(INGEST_REPORT)
    todo = group
    if table.exists():
        todo = group.join(table.read().select("run_id").distinct(), "run_id", "left_anti")
    if todo.take(1):
        table.append(report_of(todo, _responses_of(decoded, todo)))
    counts = table.read().join(group.select("run_id"), "run_id", "left_semi").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("outcome") == "fetched").alias("fetched"),
        F.count_if(F.col("outcome") != "fetched").alias("skipped"),
        F.coalesce(F.sum("zero_close_bars"), F.lit(0)).alias("zero_close_bars"))
    return counts.first().asDict()


def _responses_of(responses: DataFrame, runs: DataFrame) -> DataFrame:
    return responses.join(runs.select("run_id"), "run_id", "left_semi")


def _any_applied(store: TableStore, runs: DataFrame) -> bool:
    """Whether Bronze holds any of the runs."""
    applied = applied_runs(store)
    return applied is not None and bool(runs.join(applied.select("run_id"), "run_id", "left_semi").take(1))


def compact_bronze_table(store: TableStore) -> None:
    """Rewrite Bronze as one row per key (latest ``ingested_at``)."""
    table = store.table(BRONZE)
    replace_bronze(table, compact_bronze(table.read()))


def silver_job(store: TableStore, expected_symbols, clock: dt.datetime | None = None,
               report: JobReport | None = None, clean: Callable = silver_bars) -> DataFrame:
    """Clean live Bronze into Silver with ``clean`` and publish it behind the Silver audits."""
    report = report or JobReport()
    bronze = store.table(BRONZE).read()
    seen, kept = Observation(), Observation()
    counted = bronze.observe(seen, F.count(F.lit(1)).alias("rows"))
    silver = clean(counted, clock, buckets_for(bronze.count())).observe(kept, F.count(F.lit(1)).alias("rows"))

    def audit_fn(staged):
        return A.audit_silver(staged, expected_symbols)

    rows = store.table(SILVER).write_audit_publish(silver, audit_fn)
    live = store.table(SILVER).read()
    n_out = kept.get.get("rows")
    n_in = seen.get.get("rows")
    report.add(SILVER, rows_in=n_in, rows_out=n_out, rows_dropped=(n_in - n_out) if n_in is not None else None,
               audits=[r.asDict() for r in rows])
    return live


def gold_job(store: TableStore, expected_symbols, report: JobReport | None = None) -> DataFrame:
    """Compute indicators from live Silver and publish Gold behind the Gold audits."""
    report = report or JobReport()
    silver = store.table(SILVER).read()
    silver_count = silver.count()
    buckets = buckets_for(silver_count)
    gold = gold_indicators(silver.repartition(buckets, "symbol")).select(*GOLD_COLUMNS)
    def audit_fn(staged):
        return A.audit_gold(staged, silver_count, expected_symbols)

    rows = store.table(GOLD).write_audit_publish(gold, audit_fn, buckets)
    live = store.table(GOLD).read()
    report.add(GOLD, rows=live.count(), audits=[r.asDict() for r in rows])
    return live


def signals_job(store: TableStore, expected_symbols, report: JobReport | None = None) -> tuple[DataFrame, DataFrame]:
    """Signals from live Gold, published behind the Signals audits; then the
    signals fact is replaced and the latest-date snapshot is read back."""
    report = report or JobReport()
    gold = store.table(GOLD).read()
    gold_count = gold.count()
    signals = signals_table(gold)
    def audit_fn(staged):
        return A.audit_signals(staged, gold_count, expected_symbols)

    rows = store.table(SIGNALS).write_audit_publish(signals, audit_fn)
    live = store.table(SIGNALS).read()
    export_serving_table(store, SIGNAL_FACT, fact_signals(live))
    snapshot = latest_date_snapshot(live)
    report.add(SIGNALS, rows=live.count(), audits=[r.asDict() for r in rows],
               snapshot_rows=snapshot.count())
    return live, snapshot


def export_job(store: TableStore, report: JobReport | None = None) -> DataFrame:
    """Replace the price and indicator facts from live Gold; returns the indicator fact."""
    report = report or JobReport()
    gold, dealt = store.table(GOLD).read(), store.table(GOLD).buckets()
    buckets = dealt or buckets_for(gold.count())
    export_serving_table(store, PRICE_FACT, fact_prices(gold), buckets, bool(dealt))
    indicators = export_serving_table(store, INDICATOR_FACT, fact_indicators(gold), buckets, bool(dealt))
    report.add("export", tables=[PRICE_FACT, INDICATOR_FACT])
    return indicators


def publish_series(store: TableStore, silver: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Store the price and indicator facts with their own types, as the dashboard reads them.

    Both are bucketed alike, for about ``rows`` rows, so that joining them moves nothing. The
    indicators are computed from the stored prices.
    """
    prices, indicators = store.table("series_prices"), store.table("series_indicators")
    prices.replace(fact_prices(silver), buckets=buckets_for(rows))
    indicators.replace(fact_indicators(gold_indicators(prices.read())), buckets=buckets_for(rows), dealt=True)
    return prices.read(), indicators.read()


def store_gold(store: TableStore, silver: DataFrame, rows: int) -> DataFrame:
    """Compute Gold from ``silver``, of about so many rows, and store it without audits."""
    buckets, table = buckets_for(rows), store.table(GOLD)
    gold = gold_indicators(silver.repartition(buckets, "symbol")).select(*GOLD_COLUMNS)
    table.replace(gold, buckets=buckets, dealt=True)
    return table.read()


def rebuild_downstream(store: TableStore, expected_symbols, clock: dt.datetime | None = None,
                       report: JobReport | None = None, clean: Callable = silver_bars) -> DataFrame:
    """Silver, Gold, the price and indicator facts, then Signals; returns live Gold."""
    report = report or JobReport()
    silver_job(store, expected_symbols, clock, report, clean)
    gold = gold_job(store, expected_symbols, report)
    export_job(store, report)
    signals_job(store, expected_symbols, report)
    return gold


def daily_job(spark: SparkSession, store: TableStore, sources: Sources, run_date: str,
              initial_bronze: Sequence[str] | None = None, clock: dt.datetime | None = None,
              report: JobReport | None = None) -> DataFrame:
    """Land one trading date's daily runs into Bronze, then rebuild and publish
    every layer.  A run date with no bars is a normal day: Bronze is unchanged
    and the rebuild still runs.  Returns live Gold."""
    report = report or JobReport()
    ensure_bronze(store, initial_bronze)
    runs = sources.fetch_runs.where((F.col("job") == "daily") & (F.col("run_date") == run_date))
    ingest_runs(spark, store, sources, runs, report)
    return rebuild_downstream(store, sources.expected_symbols(), clock, report)


def revision_job(store: TableStore, sources: Sources, initial_bronze: Sequence[str] | None = None,
                 clock: dt.datetime | None = None, report: JobReport | None = None) -> DataFrame:
    """Add the bars whose close the source has revised to Bronze, then rebuild and publish every
    layer; returns live Gold.

    No stored row is changed: a revised bar is newer, so Silver takes it. A second run finds
    nothing to add. Of bars landed at the same moment, the one with the greatest close counts, as
    in the search for revisions.
    """
    report = report or JobReport()
    ensure_bronze(store, initial_bronze)
    bronze = store.table(BRONZE)
    revised = revised_bars(bronze.rows(), sources.daily_responses, sources.range_responses,
                           buckets_for(bronze.rows().count()))
    report.add("revisions", rows_inserted=append_bronze(bronze, revised))
    clean = lambda rows, at, parts: stamp_transformed(close_first_bars(rows, parts=parts), at)
    return rebuild_downstream(store, sources.expected_symbols(), clock, report, clean)


def backfill_job(spark: SparkSession, store: TableStore, sources: Sources, start_date: str,
                 end_date: str, initial_bronze: Sequence[str] | None = None,
                 clock: dt.datetime | None = None, report: JobReport | None = None) -> DataFrame:
    """Land the backfill runs of a date range (compacting Bronze before each
    run's merge), then rebuild every layer once.  Raises when the runs yield
    no bar at all; when only some are empty, the report counts them as failed
    and they stay pending.  Returns live Gold."""
    report = report or JobReport()
    ensure_bronze(store, initial_bronze)
    runs = sources.fetch_runs.where(
        (F.col("job") == "backfill") & (F.col("start_date") == start_date)
        & (F.col("end_date") == end_date))
    if not runs.take(1):
        raise RuntimeError(f"no backfill runs for {start_date}..{end_date}; Bronze unchanged")
    ingest_runs(spark, store, sources, runs, report, require_bars=not _any_applied(store, runs))
    return rebuild_downstream(store, sources.expected_symbols(), clock, report)


def run_replay(spark: SparkSession, store: TableStore, sources: Sources,
               initial_bronze: Sequence[str] | None = None, runs_per_commit: int | None = None,
               max_runs: int | None = None, report: JobReport | None = None) -> DataFrame:
    """Apply every recorded fetch run, daily and backfill, in start order;
    returns the final Bronze.  Applied runs are skipped on a rerun."""
    report = report or JobReport()
    ensure_bronze(store, initial_bronze)
    ingest_runs(spark, store, sources, sources.fetch_runs, report, runs_per_commit, max_runs)
    return store.table(BRONZE).read()


def layer_row_counts(bronze: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Rows in and out of each layer for one rebuild.

    Bronze is aggregated once per key. That aggregate gives the rows landed, valid and kept, and
    its bars are the Silver that Gold and Signals are computed from, once for both. Every count
    is an aggregate, so a stage that runs again after a lost executor counts once.
    """
    settled = settle_keys(parse_bar_date(bronze.select(*BRONZE_COLUMNS)))
    cleaning = settled.agg(F.sum("landed").alias("bronze"), F.sum("valid").alias("valid"),
                           F.count("bar").alias("silver"))
    # Asking for the same columns as above, always true, lets both parts share one aggregate.
    silver = stamp_transformed(settled_bars(settled.where("landed >= valid and valid > 0")), clock)
    # Every Gold row has an average and every Signals row a label.
    downstream = with_signals(gold_indicators(silver, with_prev_spreads=True)).agg(
        F.count("ema_12").alias("gold"), F.count("composite_signal").alias("signals"))
    counts = (cleaning.unionByName(downstream, allowMissingColumns=True)
              .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("bronze", "valid", "silver", "gold", "signals")]))
    layers = {"bronze": F.col("bronze"), "invalid": F.col("bronze") - F.col("valid"),
              "duplicate": F.col("valid") - F.col("silver"), "silver": F.col("silver"),
              "gold": F.col("gold"), "signals": F.col("signals")}
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(layer).alias("layer"), rows.cast("long").alias("rows")) for layer, rows in layers.items()])))

"""Published tables in the Spark catalog.

Spark writes, lays out and reads all data as ordinary catalog tables. A published table is a view
over the catalog table that holds its rows: readers always see one whole table, and publishing
means pointing the view at another one. A few properties of the view say which table that is and
how far each stream has come; they change together with it.

A failed audit drops the staged table and leaves the view as it was. One writer per table is
assumed. To keep tables between sessions, run Spark with a metastore.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.schemas import AUDIT_REPORT_SCHEMA, KEY

#: The view's property that names the catalog table behind it.
ROWS = "rows"
#: Before the name of a partition column: the property with the SQL that derives it.
PARTITION = "partition."
#: The property with the paths of existing data that the view reads where it lies.
LINKED = "linked"
#: The property with the number of buckets that the rows are dealt to by symbol.
BUCKETS = "symbol_buckets"
#: Bucketed tables are read one bucket to a task, however large the table is, and joined on symbol
#: and date where their rows lie.
BUCKET_READS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


class AuditFailed(RuntimeError):
    """Raised when a staged table fails its audits; the live table is unchanged."""

    def __init__(self, table: str, report: list):
        self.table = table
        self.report = report
        failed = [r["name"] for r in report if not r["passed"]]
        super().__init__(f"audit failed for {table}: {', '.join(failed)}; live table not updated")


def _quoted(text: object) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """The tables of one namespace, stored below ``root``. The session takes over ``BUCKET_READS``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = "tickvault_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        for key, value in BUCKET_READS.items():
            spark.conf.set(key, value)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {_quoted(self.root)}")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, df: DataFrame, label: str, partition_by: Sequence[str] = (), buckets: int = 0) -> str:
        """Store ``df`` as a new catalog table and return its name."""
        name = f"{self.namespace}.{label}_{uuid.uuid4().hex[:12]}"
        writer = df.write.format("parquet").option("compression", "zstd")
        if partition_by:
            # Kept with the table: overwriting replaces only the partitions that get rows.
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        if buckets:
            writer = writer.bucketBy(buckets, KEY[0]).sortBy(*KEY)
        writer.saveAsTable(name)
        return name

    def drop(self, name: str) -> None:
        """Drop a table that :meth:`write` has returned."""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` stored once, for as long as the block runs."""
        name = self.write(df, "staged")
        try:
            yield self.spark.table(name)
        finally:
            self.drop(name)


class StoredTable:
    """One published table of a :class:`TableStore`."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.spark, self.name = store, store.spark, name
        self.view = f"{store.namespace}.{name}"

    # Reading ----------------------------------------------------------------

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.view)

    def read(self) -> DataFrame:
        """The live rows."""
        return self.spark.table(self.view)

    def properties(self) -> dict[str, str]:
        if not self.exists():
            return {}
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.view}").collect()}

    def rows(self) -> DataFrame:
        """The live rows with the partition columns, which readers don't see."""
        found = self.properties()
        return self.spark.table(found[ROWS]) if ROWS in found and LINKED not in found else self.read()

    def buckets(self) -> int:
        """The number of buckets that the rows are dealt to by symbol, or 0."""
        return int(self.properties().get(BUCKETS, 0))

    def applied(self, stream: str, batch_id: int) -> bool:
        """Whether the table already holds a micro-batch of a stream."""
        return int(self.properties().get(f"stream.{stream}", -1)) >= batch_id

    # Writing ----------------------------------------------------------------

    def _publish(self, select: str, properties: dict) -> None:
        """Point the view at other rows. What each stream has applied is carried over."""
        kept = {k: v for k, v in self.properties().items() if k.startswith("stream.")}
        listed = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in {**kept, **properties}.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} TBLPROPERTIES ({listed}) AS {select}")

    def _publish_table(self, name: str, columns: Sequence[str], properties: dict) -> None:
        listed = ", ".join(f"`{c}`" for c in columns)
        self._publish(f"SELECT {listed} FROM {name}", {ROWS: name, **properties})

    def link(self, paths: Sequence[str]) -> None:
        """Publish existing Parquet data as it lies, without copying it."""
        self._publish(" UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths), {LINKED: json.dumps([*paths])})

    def replace(self, df: DataFrame, partition_by: dict[str, str] | None = None, buckets: int = 0,
                properties: dict | None = None, dealt: bool = False) -> None:
        """Publish ``df`` as the whole table.

        ``partition_by`` maps partition columns to the SQL that derives them from a row; later
        writers need not know them. With ``buckets`` the rows are dealt to buckets by symbol and
        sorted by symbol and date, so that windows over a symbol find them where they lie. ``dealt``
        says that the rows of a partition or bucket lie together in ``df`` and needn't move.
        """
        derived = partition_by or {}
        rows = df.withColumns({name: F.expr(sql) for name, sql in derived.items()}) if derived else df
        if derived and not dealt:
            rows = rows.hint("rebalance", *[F.col(name) for name in derived])
        if buckets and not dealt:
            rows = rows.repartition(buckets, KEY[0])
        name = self.store.write(rows, self.name, list(derived), buckets)
        layout = {PARTITION + n: sql for n, sql in derived.items()} | ({BUCKETS: buckets} if buckets else {})
        self._publish_table(name, df.columns, {**layout, **(properties or {})})

    def append(self, df: DataFrame, properties: dict | None = None) -> None:
        """Add rows to the live table. Linked data stays as it is, and the view reads the added
        rows beside it."""
        found = self.properties()
        if not found:
            return self.replace(df, properties=properties)
        if ROWS in found:
            return self._insert(df, properties)
        listed = ", ".join(f"`{c}`" for c in self.read().columns)
        name = self.store.write(df, self.name)
        sources = [*(f"parquet.`{p}`" for p in json.loads(found[LINKED])), name]
        return self._publish(" UNION ALL ".join(f"SELECT {listed} FROM {source}" for source in sources),
                             {LINKED: found[LINKED], ROWS: name, **(properties or {})})

    def overwrite_partitions(self, df: DataFrame, properties: dict | None = None) -> None:
        """Replace the partitions that ``df`` has rows for, and no others."""
        self._insert(df, properties, overwrite=True)

    def _insert(self, df: DataFrame, properties: dict | None, overwrite: bool = False) -> None:
        found = self.properties()
        derived = {k.removeprefix(PARTITION): F.expr(sql) for k, sql in found.items() if k.startswith(PARTITION)}
        rows = df.withColumns(derived) if derived else df
        rows.select(*self.spark.table(found[ROWS]).columns).write.insertInto(found[ROWS], overwrite=overwrite)
        # The rows of a stream's micro-batch are written by a session of its own.
        self.spark.catalog.refreshTable(found[ROWS])
        self.note(properties or {})

    def note(self, properties: dict) -> None:
        """Set properties of the live table."""
        if properties:
            listed = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in properties.items())
            self.spark.sql(f"ALTER VIEW {self.view} SET TBLPROPERTIES ({listed})")

    def write_audit_publish(self, df: DataFrame, audit_fn: Callable[[DataFrame], DataFrame], buckets: int = 0) -> list:
        """Stage ``df``, audit the staged rows, publish only on a full pass. With ``buckets`` the
        rows must be partitioned by symbol into as many parts.

        Returns the audit report rows.  On any failed check it raises
        :class:`AuditFailed`; if the audit itself errors, the error propagates.
        In both cases the staged table is dropped and the live table is
        unchanged.  On a pass the staged table becomes the live one
        without being copied.
        """
        name = self.store.write(df, self.name, buckets=buckets)
        try:
            report = audit_fn(self.spark.table(name)).collect()
            if any(not r["passed"] for r in report):
                raise AuditFailed(self.name, report)
            self._publish_table(name, df.columns, {BUCKETS: buckets} if buckets else {})
            return report
        except BaseException:
            self.store.drop(name)
            raise


def progress(stream: str, batch_id: int) -> dict[str, int]:
    """The property that records a stream's last applied micro-batch."""
    return {f"stream.{stream}": batch_id}


def run_entries(runs: DataFrame, note: str = "") -> DataFrame:
    """Entries of the applied runs for those named by the column ``run_id``."""
    return runs.select("run_id", F.current_timestamp().alias("applied_at"), F.lit(note).alias("note"))


def report_frame(spark: SparkSession, rows: list) -> DataFrame:
    """Audit report rows as a DataFrame of ``(name, passed, message)``."""
    return spark.createDataFrame([(r["name"], r["passed"], r["message"]) for r in rows],
                                 AUDIT_REPORT_SCHEMA)

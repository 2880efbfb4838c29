"""Read and write plain Parquet tables under a warehouse directory.

Tables are stored at ``<root_dir>/<name>.parquet`` and work with any Parquet reader. Each table supports one writer
at a time. Existing data is only replaced by Spark's overwrite mode, after the new rows have been computed.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, raise_error
from pyspark.sql.types import StructType

from tremorline.concurrency import map_concurrently
from tremorline.schemas import DOUBLE, TableSpec
from tremorline.session import session_settings
from tremorline.storage.folders import StoragePath, TempDirectory
from tremorline.storage.workspace import create_work_dir

# Small writes are dominated by file-open overhead, so keep AQE from coalescing them into a single task.
_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Only DataSource V2 can push counts down to Parquet footers, so remove Parquet from the default V1 source list.
_COUNT_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Spark's error condition for a directory with no data files.
_NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"


class TableError(Exception):
    """Raised when a table is missing or data does not match its declared schema or partitioning."""


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Reorder and cast columns to match the table schema, replacing NaN with null.

    Missing or unknown columns and incompatible types fail immediately; null partition values fail at write time.
    """
    missing = set(spec.columns) - set(rows.columns)
    unknown = set(rows.columns) - set(spec.columns)
    if missing or unknown:
        raise TableError(
            f"{spec.name}: missing columns {sorted(missing)}, unknown columns {sorted(unknown)}"
        )
    exprs = {
        name: expr(f"nanvl({name}, NULL)")
        for name, data_type in spec.columns.items()
        if data_type == DOUBLE
    }
    for name in spec.partition_by:
        exprs[name] = coalesce(
            name, raise_error(f"{spec.name}: {name} must not be null")
        )
    return rows.to(spec.schema).withColumns(exprs)


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted, distinct non-null values of a low-cardinality column, such as a date or bucket."""
    return sorted(
        value for (value,) in rows.select(column).dropna().distinct().collect()
    )


class Table:
    """A Parquet table. All ``partitions`` arguments are values of the first partition column."""

    def __init__(
        self, root: StoragePath, spec: TableSpec, catalog_name: str | None = None
    ):
        self.spark = root.spark
        self.catalog_name = catalog_name
        self.spec = spec
        self.location = root / f"{spec.name}.parquet"
        self._staging = root / "_staged" / spec.name

    def create(self) -> None:
        """Create an empty, readable table if it does not exist."""
        self.location.make_folder()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table with its declared schema. If ``partitions`` is given, only their files are listed and read."""
        self._require()
        schema, location = self.spec.schema, self.location
        reader = self.spark.read.schema(schema)
        if partitions is not None:
            reader = reader.option("basePath", location.path)
            location /= self._partition + "={" + ",".join(map(str, partitions)) + "}"
            if not location.has_matches():
                return create_empty_dataframe(self.spark, schema)
        return reader.parquet(location.path).to(schema)

    def partitions(self) -> list[str]:
        """List the partition values that have a directory."""
        prefix = f"{self._partition}="
        return [
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        ]

    @contextmanager
    def row_counts(self, partitions: Collection) -> Iterator[DataFrame]:
        """Yield the row ``count`` of each non-empty partition in ``partitions``.

        Inside the context, only Parquet footers are read. Listing directories is not enough, because a truncated
        partition keeps its directory.
        """
        with session_settings(self.spark, _COUNT_CONF):
            yield self.read(partitions).groupBy(self._partition).count().filter(
                col("count") > 0
            )

    def verify(self) -> None:
        """Raise if the data files are missing a declared column, which ``read`` would fill with nulls."""
        self._require()
        try:
            missing = set(self.spec.columns) - set(
                self.spark.read.parquet(self.location.path).columns
            )
        except AnalysisException as error:
            if error.getCondition() == _NO_FILES_ERROR_CLASS:
                return
            raise
        if missing and not self.read().isEmpty():
            raise TableError(
                f"table {self.spec.name} lacks the columns {sorted(missing)}"
            )

    def verify_folders(self) -> None:
        """Raise if the stored partition columns differ from the spec, as a write would make the table unreadable."""
        path, actual_columns = self.location, []
        while first_entry := next(
            (name for name in path.names() if not name.startswith(("_", "."))), None
        ):
            if "=" not in first_entry:
                break
            actual_columns.append(first_entry.partition("=")[0])
            path /= first_entry
        if first_entry and tuple(actual_columns) != self.spec.partition_by:
            raise TableError(
                f"table {self.spec.name} is split by {actual_columns}, not by {list(self.spec.partition_by)}"
            )

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def append_missing(
        self, rows: DataFrame, keys: Sequence[str], partitions: Collection | None = None
    ) -> None:
        """Append rows whose keys are not already in the table (or in ``partitions``), making reruns idempotent."""
        self.create()
        self.append(
            rows.join(self.read(partitions).select(*keys), list(keys), "left_anti")
        )

    def remove_matching(self, keys: DataFrame, partitions: Collection) -> None:
        """Delete rows in ``partitions`` that match ``keys``. Partitions with no matches are not rewritten."""
        affected = distinct_values(
            self.read(partitions).join(keys, keys.columns, "left_semi"), self._partition
        )
        if affected:
            self.rewrite(
                self.read(affected).join(keys, keys.columns, "left_anti"), affected
            )

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``rows``. A failed job leaves them unchanged."""
        self._write(rows, "overwrite")

    def replace(self, rows: DataFrame, partitions: Collection = ()) -> int:
        """Overwrite the partitions present in ``rows`` and truncate any of ``partitions`` that receive no rows.

        Returns the number of rows written.
        """
        if len(self.spec.partition_by) != 1:
            raise TableError(
                f"{self.spec.name}: only a table with one partition column can be replaced by parts"
            )
        metrics = Observation()
        self.create()
        self._write(rows, "overwrite", metrics)
        for value in sorted(
            set(map(str, partitions)) - set(map(str, metrics.get["partitions"]))
        ):
            partition_dir = self.location / f"{self._partition}={value}"
            if partition_dir.exists():
                empty_df = (
                    conform_to_schema(rows, self.spec).drop(self._partition).limit(0)
                )
                empty_df.write.mode("overwrite").parquet(partition_dir.path)
        self._refresh()
        return metrics.get["rows"]

    def rewrite(self, rows: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite ``partitions``, or an entire unpartitioned table, through a staging directory.

        Use this for data that a rerun could not rebuild. The rows may be derived from this table, as they are
        staged first. If publishing is interrupted, the next job that opens the table retries it.
        """
        staging_dir = TempDirectory(self._staging, "rewrite")
        try:
            conform_to_schema(rows, self.spec).write.parquet(
                (staging_dir / "rows").path
            )
            (staging_dir / "partitions.txt").write_text("\n".join(map(str, partitions)))
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / "READY").write_text()
        self._publish(staging_dir, partitions)
        staging_dir.remove()

    def finish_rewrites(self) -> None:
        """Recover interrupted rewrites by publishing any fully staged, unpublished data."""
        for name in self._staging.names():
            staging_dir = self._staging / name
            if (staging_dir / "READY").exists() and not (
                staging_dir / "PUBLISHED"
            ).exists():
                lines = self.spark.read.text((staging_dir / "partitions.txt").path)
                self._publish(staging_dir, distinct_values(lines, "value"))

    def _publish(self, staging_dir: StoragePath, partitions: Collection) -> None:
        rows = self.spark.read.schema(self.spec.schema).parquet(
            (staging_dir / "rows").path
        )
        if self.spec.partition_by:
            self.replace(rows, partitions)
        else:
            self._write(rows, "overwrite")
        (staging_dir / "PUBLISHED").write_text()

    @property
    def _partition(self) -> str:
        return self.spec.partition_by[0]

    def _require(self) -> None:
        if not self.location.exists():
            raise TableError(
                f"table {self.spec.name} is missing at {self.location.path}"
            )

    def _write(
        self, rows: DataFrame, mode: str, metrics: Observation | None = None
    ) -> None:
        partition_columns = self.spec.partition_by
        # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
        rows = conform_to_schema(rows, self.spec).hint("rebalance", *partition_columns)
        if metrics is not None:
            rows = rows.observe(
                metrics,
                count("*").alias("rows"),
                collect_set(self._partition).alias("partitions"),
            )
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.spec.sort_by)
        writer = (
            rows.write.mode(mode)
            .partitionBy(*partition_columns)
            .option("partitionOverwriteMode", "dynamic")
        )
        with session_settings(
            rows.sparkSession, _WRITE_CONF if partition_columns else {}
        ):
            writer.parquet(self.location.path)
        self._refresh()

    def _refresh(self) -> None:
        if self.catalog_name:
            self.spark.catalog.refreshTable(self.catalog_name)


class Warehouse:
    """A directory of tables. Inputs, watch lists, raw tables and reports may share a warehouse or use separate ones."""

    def __init__(self, spark: SparkSession, root_dir: str, is_sandbox: bool = False):
        self.spark = spark
        self.root = StoragePath(spark, str(root_dir))
        self.is_sandbox = is_sandbox
        self.catalog_names: dict[str, str] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return a table handle for reading."""
        return Table(self.root, spec, self.catalog_names.get(spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def verify(self, spec: TableSpec) -> None:
        self.table(spec).verify()

    def open(self, spec: TableSpec) -> Table:
        """Open a table for writing, after validating its partition layout and recovering interrupted rewrites."""
        table = self.table(spec)
        table.verify_folders()
        table.finish_rewrites()
        return table

    def sandbox(self, *specs: TableSpec) -> Warehouse:
        """Copy the given tables to a new warehouse in the shared working directory, to run a job in isolation."""
        sandbox = Warehouse(
            self.spark, create_work_dir(self.spark, "sandbox").path, is_sandbox=True
        )
        map_concurrently(
            self.spark, lambda spec: sandbox.open(spec).append(self.read(spec)), specs
        )
        return sandbox


def read_tables(
    spark: SparkSession, root_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read tables from a warehouse directory, in the order given."""
    return [Warehouse(spark, root_dir).read(spec) for spec in specs]

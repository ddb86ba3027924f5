"""Tables maintained incrementally across runs, by upserts or deduplicated appends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType

from yearmark.folders import exists
from yearmark.functions.dates import utc_month
from yearmark.scaling.reuse import stage
from yearmark.sources.outputs import get_latest_version, new_version


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_append_only_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a snapshot of an append-only Parquet table; empty if it does not exist yet."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class KeyedTable:
    """The table ``name`` in a versioned ``output``, where each change creates a new version."""

    spark: SparkSession
    output: str
    name: str
    key: Sequence[str]

    def read(self) -> DataFrame | None:
        """Return the current rows, or None before the first write."""
        version = get_latest_version(self.spark, self.output)
        return version.read(self.name) if version else None

    def read_or_start(self, initial_df: DataFrame) -> DataFrame:
        """Read the table, initializing it with ``initial_df`` if it was never written."""
        current_df = self.read()
        return self.replace(initial_df) if current_df is None else current_df

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        with new_version(self.spark, self.output) as version:
            return version.write(self.name, df)

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Insert or replace rows by key. Empty changes to an existing table create no version."""
        previous = get_latest_version(self.spark, self.output)
        if previous:
            changes = stage(changes)
            if changes.isEmpty():
                return previous.read(self.name)
        with new_version(self.spark, self.output) as version:
            return version.update(self.name, previous, changes, self.key)


@dataclass(frozen=True)
class DeduplicatedTable:
    """A Parquet table deduplicated by key and partitioned by the month of its ``time`` column.

    Duplicates share a timestamp, so a batch is compared only with its own month partitions.
    Deduplication uses the stored rows instead of streaming state, so late rows are never dropped.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    time: str

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._with_month().drop("month")

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Read only the partitions for the months present in ``batch_df``."""
        months = [
            month
            for (month,) in batch_df.select(utc_month(self.time)).distinct().collect()
        ]
        return self._with_month().filter(col("month").isin(months)).drop("month")

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return one row for each key in ``batch_df`` that is not stored yet."""
        deduplicated_df = batch_df.dropDuplicates(list(self.key))
        if not exists(self.spark, self.path):
            return deduplicated_df
        stored_keys = self.read_around(batch_df).select(*self.key)
        return deduplicated_df.join(stored_keys, list(self.key), "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows. All rows for a key must come from one task, so they land in one file."""
        writer = df.withColumn("month", utc_month(self.time)).write.option(
            "maxRecordsPerFile", 0
        )
        writer.parquet(self.path, mode="append", partitionBy="month")

    def _with_month(self) -> DataFrame:
        schema = StructType([*self.schema, StructField("month", DateType())])
        return read_append_only_table(self.spark, self.path, schema)

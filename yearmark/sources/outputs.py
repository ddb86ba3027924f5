"""Versioned job outputs, stored as numbered folders of Parquet tables.

The first run writes to ``<output>/v000001`` and the next to ``v000002``, each adding a completion
marker last. Readers use the highest complete version. A rerun therefore replaces all of a job's
tables atomically, a failed run leaves the previous version readable, and nothing is overwritten.
An output supports only one writer at a time.

A run that changes a small part of a table writes only ``<table>_changes``, and records in
``<table>_changes.json`` the base version that holds the remaining rows. Expiring versions older
than the base is left to the storage owner.
"""

import json
import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from yearmark import folders
from yearmark.errors import InputError
from yearmark.scaling.compression import get_vector_write_options
from yearmark.scaling.joins import upsert
from yearmark.scaling.sizing import estimate_size_bytes

COMPLETE_MARKER = "_COMPLETE"

# A table is fully rewritten once its accumulated changes exceed this fraction of its size.
REWRITE_SHARE = 0.25


@dataclass(frozen=True)
class Version:
    """The tables and JSON metadata written by one run of a job."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table or file ``name``."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        writer = rows.write.options(**get_vector_write_options(rows))
        writer.parquet(self.path(name), partitionBy=partition_by)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .select(rows.columns)
        )

    def update(
        self,
        name: str,
        previous: "Version | None",
        changes: DataFrame,
        key: Sequence[str],
        hot_keys: Sequence[int] = (),
    ) -> DataFrame:
        """Upsert ``changes`` into the table from ``previous``, replacing all rows of matching keys.

        For skewed keys, pass the result of ``find_hot_keys``; it is saved for later reads.
        """
        if previous is None:
            return self.write(name, changes)
        base = previous._base_of(name)
        if base != previous:
            changes = upsert(previous.read(f"{name}_changes"), changes, key, hot_keys)
        base_df = base.read(name)
        delta_df = self.write(f"{name}_changes", changes)
        updated_df = upsert(base_df, delta_df, key, hot_keys)
        if estimate_size_bytes(delta_df) > REWRITE_SHARE * estimate_size_bytes(base_df):
            return self.write(name, updated_df)
        metadata = {
            "base": posixpath.basename(base.folder),
            "key": key,
            "hot": hot_keys,
        }
        self.write_note(f"{name}_changes", metadata)
        return updated_df

    def read(self, name: str) -> DataFrame:
        """Read a table, merging it with its base version if it was stored as changes."""
        if not self.holds_changes_to(name):
            return self.spark.read.parquet(self._existing(name))
        metadata = self.read_note(f"{name}_changes")
        changes = self.read(f"{name}_changes")
        return upsert(
            self._base_of(name).read(name),
            changes,
            metadata["key"],
            metadata.get("hot", ()),
        )

    def holds_changes_to(self, name: str) -> bool:
        """Return whether the table ``name`` is stored as changes to an earlier version."""
        return folders.exists(self.spark, self.path(f"{name}_changes.json"))

    def write_note(self, name: str, content: Any) -> None:
        """Write small metadata, such as settings or metrics, as JSON."""
        folders.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(content, indent=1)
        )

    def read_note(self, name: str) -> Any:
        """Read the JSON metadata written by ``write_note``."""
        return json.loads(folders.read_text(self.spark, self._existing(f"{name}.json")))

    def _base_of(self, name: str) -> "Version":
        if not self.holds_changes_to(name):
            return self
        base = self.read_note(f"{name}_changes")["base"]
        return Version(self.spark, f"{posixpath.dirname(self.folder)}/{base}")

    def _existing(self, name: str) -> str:
        if not folders.exists(self.spark, self.path(name)):
            raise InputError(
                f"{self.folder} holds no {name}; is it the output of another job?"
            )
        return self.path(name)


def _get_version(spark: SparkSession, output: str, number: int) -> Version:
    return Version(spark, f"{output}/v{number:06d}")


def _list_version_numbers(spark: SparkSession, output: str) -> list[int]:
    names = folders.list_names(spark, output, "v[0-9]*")
    return [int(name[1:]) for name in names if re.fullmatch("v[0-9]{6,}", name)]


@contextmanager
def new_version(spark: SparkSession, output: str | None) -> Iterator[Version]:
    """Yield the next version of ``output`` (or a scratch folder); mark it complete on success."""
    output = output or folders.create_scratch_folder(spark)
    version = _get_version(
        spark, output, max(_list_version_numbers(spark, output), default=0) + 1
    )
    yield version
    folders.write_text(spark, version.path(COMPLETE_MARKER), "")


def get_latest_version(spark: SparkSession, output: str) -> Version | None:
    """Return the latest complete version of ``output``, or None if there is none."""
    for number in sorted(_list_version_numbers(spark, output), reverse=True):
        version = _get_version(spark, output, number)
        if folders.exists(spark, version.path(COMPLETE_MARKER)):
            return version
    return None


def open_output(spark: SparkSession, output: str) -> Version:
    """Return the latest complete version of ``output``, or raise ``InputError``."""
    version = get_latest_version(spark, output)
    if version is None:
        raise InputError(f"{output} holds no finished run")
    return version

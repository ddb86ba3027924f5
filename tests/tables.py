"""Helpers for building small input tables and comparing actual and expected results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from yearmark.sources.schemas import SCHEMAS


def utc_timestamp(month=6, day=1, *time_parts):
    """Return a UTC timestamp in 2024."""
    return datetime(2024, month, day, *time_parts, tzinfo=UTC)


def job(
    length="2 years", title="Engineer", subtitle="Acme", company_id="acme", **fields
):
    """Build one entry of the ``experience`` array."""
    duration = None if length is None else f"Jan 2020 - Jun 2024 {length}"
    base_fields = {"title": title, "subtitle": subtitle, "company_id": company_id}
    return {**base_fields, "duration": duration, "duration_short": length, **fields}


def make_education(*titles):
    """Build an ``education`` array with one entry per title."""
    return [{"title": title} for title in titles]


def make_profile(
    profile_id,
    experience,
    education=({"title": "Alder College"},),
    crawled_at=None,
    **fields,
):
    """Build a row of the ``profiles`` table."""
    array_fields = {"experience": experience, "education": education}
    return {
        "id": profile_id,
        "crawled_at": crawled_at or utc_timestamp(),
        **array_fields,
        **fields,
    }


def make_school_page(cost="$20K", graduation="80%", acceptance="50%"):
    """Build the HTML of a school page, omitting statistics that are None."""
    stats = {
        "Avg cost after aid": cost,
        "Graduation rate": graduation,
        "Acceptance rate": acceptance,
    }
    return "".join(
        f"<div><span>{label}</span><b>{text}</b></div>"
        for label, text in stats.items()
        if text is not None
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples, using the named table's declared schema."""
    schema = to_arrow_schema(
        SCHEMAS["word_vectors" if table_name.startswith("word_vectors") else table_name]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame from dicts or tuples, using the named table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        table_path = Path(data_dir) / f"{table_name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_path / f"{len(list(table_path.iterdir()))}.parquet",
        )
    return str(data_dir)


def load(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"create view {table_path.stem} as select * from '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def to_records(table):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps in UTC."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match, counting duplicates but ignoring order and float32 rounding."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def _sorted_tuples(rows):
    records = to_records(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in records
    ]
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value[-7:]])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value * math.pi:.5g}"))
    return (1, value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=2e-7, abs_tol=1e-12)
    if isinstance(got, list) and got and isinstance(got[0], float):
        return len(got) == len(wanted) and np.allclose(
            got, wanted, rtol=2e-7, atol=1e-7
        )
    return type(got) is type(wanted) and got == wanted

"""Helpers for inspecting Spark query plans and partition skew."""

import contextlib
import io
import re

from pyspark.sql.functions import spark_partition_id


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_shuffled_columns(plans):
    exchange_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", "\n".join(plans)))
    return set(re.findall(r"(\w+)#", exchange_inputs))

"""Readers for pretrained word vectors and lemma lists in their published text formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    trim,
)


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read GloVe or fastText word vectors from lines such as ``engineer 0.12 -0.5 ...``.

    The optional header with the vocabulary size and dimension is skipped. A duplicate word keeps
    its first vector, since these files list frequent words first.
    """
    fields = split(rtrim("value"), " ")
    position = struct("_metadata.file_path", "_metadata.file_block_start", "row")
    return (
        spark.read.text(path)
        .withColumn("row", monotonically_increasing_id())
        .select("value", position.alias("place"))
        .filter(~col("value").rlike(r"\A([0-9]+ [0-9]+)? *\z"))
        .withColumn("embedding", F.slice(fields, 2, size(fields)).cast("array<float>"))
        .groupBy(fields[0].alias("token"))
        .agg(min_by("embedding", "place").alias("embedding"))
    )


def read_lemma_forms(spark: SparkSession, path: str) -> DataFrame:
    """Read lowercase token-to-lemma mappings from lines such as ``lead -> leads leading led``.

    A token listed under several lemmas maps to the alphabetically first one.
    """
    parts = split(lower("value"), r"\s*->\s*", 2)
    forms = regexp_extract_all(get(parts, 1), lit(r"\S+"), 0)
    return (
        spark.read.text(path)
        .select(explode(forms).alias("token"), trim(parts[0]).alias("lemma"))
        .groupBy("token")
        .agg(F.min("lemma").alias("lemma"))
    )

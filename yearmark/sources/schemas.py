"""Declared schemas for all input tables, and validation against them."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

# (actual, declared) type pairs that the Parquet reader converts losslessly.
WIDENINGS = ((INT, LONG), (FLOAT, DOUBLE), (TimestampNTZType(), TIMESTAMP))


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EXPERIENCE = ArrayType(
    _struct(
        title=STRING,
        subtitle=STRING,
        company_id=STRING,
        duration=STRING,
        duration_short=STRING,
        description=STRING,
    )
)
EDUCATION = ArrayType(_struct(title=STRING, degree=STRING))

SCHEMAS = {
    "profiles": _struct(
        id=LONG,
        crawled_at=TIMESTAMP,
        current_company_id=STRING,
        experience=EXPERIENCE,
        education=EDUCATION,
        recommendations_count=LONG,
        about=STRING,
    ),
    "candidates": _struct(
        candidate_id=LONG,
        received_at=TIMESTAMP,
        company_id=STRING,
        title=STRING,
        subtitle=STRING,
        experience=EXPERIENCE,
        education=EDUCATION,
        recommendations_count=LONG,
    ),
    "companies": _struct(
        company_id=STRING,
        crawled_at=TIMESTAMP,
        company_name=STRING,
        company_size=STRING,
        industry=STRING,
    ),
    "school_worklist": _struct(row_no=LONG, title=STRING),
    "school_pages": _struct(
        page_id=LONG, title=STRING, fetched_at=TIMESTAMP, html=STRING
    ),
    "school_stats": _struct(
        university=STRING,
        avg_cost_after_aid=DOUBLE,
        graduation_rate=DOUBLE,
        acceptance_rate=DOUBLE,
    ),
    "school_csv_lines": _struct(line_id=LONG, file_name=STRING, raw_line=STRING),
    "prediction_log": _struct(
        prediction_id=LONG,
        model_name=STRING,
        scored_at=TIMESTAMP,
        score=DOUBLE,
        stayed=INT,
    ),
    "lemma_forms": _struct(token=STRING, lemma=STRING),
    "word_vectors": _struct(token=STRING, embedding=ArrayType(FLOAT)),
    "flat_jobs": _struct(
        id=LONG,
        pos=INT,
        title=STRING,
        company_id=STRING,
        more_than_year=INT,
        job_months=LONG,
    ),
}


def find_schema_mismatches(
    actual: DataType, declared: DataType, column: str = ""
) -> Iterator[str]:
    """Yield a message for each missing or mistyped declared column, including nested fields."""
    if isinstance(actual, StructType) and isinstance(declared, StructType):
        for field in declared:
            field_path = f"{column}.{field.name}" if column else field.name
            if field.name in actual.names:
                yield from find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"column {field_path} is missing"
    elif isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        yield from find_schema_mismatches(
            actual.elementType, declared.elementType, column
        )
    elif actual != declared and (actual, declared) not in WIDENINGS:
        yield f"column {column} is {actual.simpleString()}, expected {declared.simpleString()}"

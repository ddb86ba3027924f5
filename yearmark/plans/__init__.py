"""Batch jobs: read the inputs, run the operators, write the outputs and return the result.

Every job takes the Spark session and ``data``, the location of the input tables (see
``yearmark.sources.tables``). Jobs that write results also take ``output``; if it is omitted, they
write to a scratch folder that exists for the lifetime of the Spark application.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding jobs.
"""

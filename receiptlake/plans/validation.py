"""Checks of the loaded tables' shape and of the report queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlake import schemas


def table_columns(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Columns and Spark SQL types of each table, in table order (ordinal from 1)."""
    rows = []
    for table, df in tables.items():
        if df is None:
            continue
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((table, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def validate_columns(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Expected (table, column) pairs missing from the actual tables; a missing table lacks all.

    Names compare case-sensitively; extra columns, types and order are ignored.
    """
    expected = spark.createDataFrame(
        [(t, c) for t, cols in schemas.EXPECTED_COLUMNS.items() for c in cols],
        "table_name string, column_name string",
    )
    actual = table_columns(spark, tables).select("table_name", "column_name")
    return expected.join(actual, ["table_name", "column_name"], "left_anti")


def validate_queries(spark: SparkSession, queries: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Run each query and class it as 'rows', 'empty' or 'failed'; a failure does not stop the rest.

    Only the row count of each result reaches the driver.
    """
    rows = []
    for name, build in queries.items():
        try:
            n = build().count()
            rows.append((name, "rows" if n else "empty", int(n), None))
        except Exception as exc:
            rows.append((name, "failed", None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, "query string, status string, row_count long, error string").select(
        "query", "status", "row_count", F.col("error")
    )

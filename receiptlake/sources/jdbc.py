"""Copy the loaded tables into a relational database over JDBC.

Each table is written with Spark's JDBC sink in ``overwrite`` mode, which
drops and recreates the table (strings with a checked length as VARCHAR, all
else as the database's dialect has it), then inserts from every partition of
the table in parallel batches.  After the
write the table is counted back through JDBC, so the returned count is what
the database holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receiptlake import schemas

def column_types(table: str) -> str:
    """The ``createTableColumnTypes`` option for one table: its strings of limited length.

    The database's dialect chooses the types of all other columns, text without a limit included.
    """
    limits = schemas.MAX_LENGTHS[table]
    return ", ".join(f"{f} VARCHAR({limits[f]})" for f in schemas.TABLES[table].fieldNames() if f in limits)


def export_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> DataFrame:
    """Replace each database table with its source table; returns (table_name, rows_written)."""
    props = dict(properties or {})
    written = []
    for name, df in tables.items():
        (
            df.select(*schemas.TABLES[name].fieldNames())
            .write.format("jdbc")
            .mode("overwrite")
            .option("url", url)
            .option("dbtable", name)
            .option("createTableColumnTypes", column_types(name))
            .option("batchsize", str(batch_size))
            .options(**props)
            .save()
        )
        count = (
            spark.read.format("jdbc").option("url", url).option("dbtable", name).options(**props).load().count()
        )
        written.append((name, int(count)))
    return spark.createDataFrame(written, "table_name string, rows_written long")

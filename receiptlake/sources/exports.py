"""Raw export lines: the three landing tables and JSON-lines files.

A landing table holds one row per line of an export file:
``line_id, export_file, line_no, exported_at, body``.  Source order is
``export_file`` then ``line_no``; every "first" in the loaders means first
in that order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.functions.documents import parse_document, parse_status
from receiptlake.session import prepare

#: Tasks that parse the lines of one split (128 MB of files at most).
TASKS_PER_SPLIT = 4
#: Columns that tell the lines of a table apart.
LINE_PLACE = ("line_id", "export_file", "line_no")


@dataclass(frozen=True)
class ExportLines:
    """The raw lines of the three collections."""

    users: DataFrame
    brands: DataFrame
    receipts: DataFrame

    def of(self, collection: str) -> DataFrame:
        return getattr(self, collection)


def read_exports(spark: SparkSession, source_dir: str) -> ExportLines:
    """Read the landing tables ``user_exports``, ``brand_exports`` and ``receipt_exports``.

    ``source_dir`` is a folder holding one Parquet table per collection.
    """
    prepare(spark)
    base = source_dir.rstrip("/")
    frames = {
        c: spread(spark.read.parquet(f"{base}/{t}.parquet").select(*schemas.EXPORT_LINE_SCHEMA.fieldNames()))
        for c, t in schemas.EXPORT_TABLES.items()
    }
    return ExportLines(**frames)


def spread(lines: DataFrame) -> DataFrame:
    """Deal lines evenly to tasks, several for every split of the scan.

    Parsing is the costly step, and a Parquet row group is read by one task,
    however many splits its file has: the lines of a large table often lie in
    a few row groups, and most splits are empty.  So lines are dealt by
    their place before they are parsed.  The number of tasks grows with the
    bytes of the table.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, TASKS_PER_SPLIT * lines.rdd.getNumPartitions())
    return lines.repartition(tasks, *LINE_PLACE)


def land_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines export files into the landing-table shape.

    Lines are read as text, so blank and cut-off lines survive to be
    classified.  ``line_no`` is the 1-based line within its file.  A file
    may be split across tasks; each split reads its lines in order with
    consecutive row ids, so the line number is the split's offset (the line
    count of earlier splits of the same file, a prefix sum over the small
    per-split table) plus the row's index within its split.  No task ever
    holds a whole file.  ``line_id`` is a 64-bit hash of file and line number,
    so lines landed on different days have different ids, and a file landed
    again has the same ones.
    """
    prepare(spark)
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace("value", "\r$", "").alias("body"),
        F.col("_metadata.file_path").alias("export_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = raw.groupBy("export_file", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("export_file").orderBy("_split")
    splits = splits.withColumn("_offset", F.sum("_n").over(earlier) - F.col("_n"))
    line_no = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return (
        raw.join(splits, ["export_file", "_split"])
        .withColumn("line_no", line_no)
        .select(F.xxhash64("export_file", "line_no").alias("line_id"), "export_file", "line_no", "exported_at", "body")
    )


def classify_lines(lines: DataFrame, collection: str) -> DataFrame:
    """Add the parsed document ``doc`` and ``parse_status`` to raw lines."""
    return lines.select(
        F.lit(collection).alias("collection"),
        "line_id",
        "export_file",
        "line_no",
        "exported_at",
        "body",
        parse_document(F.col("body")).alias("doc"),
    ).withColumn("parse_status", parse_status(F.col("body"), F.col("doc")))


def scan_export_lines(exports: ExportLines) -> DataFrame:
    """One row per raw line of the three collections with its parse status.

    Nothing is dropped or merged; repeated bodies give repeated rows.
    """
    parts = [
        classify_lines(exports.of(c), c).select(
            "collection", "line_id", "export_file", "line_no", "parse_status"
        )
        for c in schemas.COLLECTIONS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

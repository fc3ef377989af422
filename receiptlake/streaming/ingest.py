"""Continuous ingestion of export lines with Structured Streaming.

Export lines arrive as new Parquet files of the landing tables.  Parsing,
classification and normalisation are the same stateless expressions the
batch loaders use.  Where a result keeps only the first line per id, a
streaming aggregation keeps, per id in the state store, the earliest line
in source order (with the few fields the result needs) and the time of the
id's latest micro-batch; the micro-batch that brings an id's earliest line
emits it.  Files can arrive out of order, so an id is emitted again if an
earlier line comes later, and results take the earliest emission.  State and
progress live in the query's checkpoint, and everything runs in the JVM.

Outputs are written either by Parquet file sinks, whose commit log makes
each micro-batch visible exactly once, or into one folder per micro-batch
that a replayed batch overwrites; so stopping and restarting from the
checkpoint neither loses nor repeats rows.  Each job runs with an
``availableNow`` trigger: it processes every line that has arrived, then
stops; running it again picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlake import schemas
from receiptlake.operators import constraints as C
from receiptlake.operators import normalize as N
from receiptlake.operators.brand_lines import item_brands
from receiptlake.functions.values import month_label
from receiptlake.session import prepare
from receiptlake.sources.exports import LINE_PLACE, spread
from receiptlake.sources.store import _fs

#: Bytes of files in a micro-batch, unless it is given in files.
BATCH_BYTES = 64 << 30
#: Bytes of files whose lines one task parses.
TASK_BYTES = 32 << 20


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders; a table stored as one file is watched through a one-file glob."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


_PLACE = ("export_file", "line_no")


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None, dealt: bool = True) -> DataFrame:
    """Export lines of one landing table as a stream of new files.

    A Parquet row group is read by one task, so a micro-batch of a few large
    files would be parsed by a few tasks.  Unless the caller does so for each
    micro-batch, raw lines are ``dealt`` to tasks by their place first, to more
    of them the more bytes have landed.
    """
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    lines = spark.readStream.schema(schemas.EXPORT_LINE_SCHEMA).option(*size).parquet(_stream_path(spark, path))
    if not dealt:
        return lines
    fs, jpath = _fs(spark, path)
    landed = fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0
    tasks = max(spark.sparkContext.defaultParallelism, min(landed, BATCH_BYTES) // TASK_BYTES)
    return lines.repartition(tasks, *LINE_PLACE)


def first_seen(rows: DataFrame, key: str) -> DataFrame:
    """Per ``key``: its earliest row in source order and the batch time of its latest row.

    A streaming aggregation in update mode: the state store keeps, per key,
    ``min(struct(export_file, line_no, arrived, payload...))`` and the latest
    arrival.  ``current_timestamp()`` is the micro-batch's own time (fixed
    in the offset log, so a replayed batch sees the same value).  Each
    micro-batch outputs the keys it touched; :func:`new_firsts` keeps those
    whose earliest row arrived in that same batch.  Rows are combined on the
    map side first, so a hot key costs one row per task per batch.
    """
    payload = [c for c in rows.columns if c not in (key, "export_file", "line_no")]
    stamped = rows.withColumn("_arrived", F.current_timestamp())
    return stamped.groupBy(key).agg(
        F.min(F.struct("export_file", "line_no", "_arrived", *payload)).alias("_first"),
        F.max("_arrived").alias("_last"),
    )


def new_firsts(batch: DataFrame, key: str) -> DataFrame:
    """Keys whose earliest row came in this micro-batch, with that row and its place in source order."""
    return batch.where(F.col("_first._arrived") == F.col("_last")).select(key, "_first.*").drop("_arrived")


def _emit_per_batch(df: DataFrame, key: str, out: str, name: str, shape) -> object:
    """Start an update-mode query writing ``shape(new first rows)`` of each micro-batch to its own folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        shape(new_firsts(batch, key)).write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

    return (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )


def _sink(df: DataFrame, path: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _run_all(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


# ---------------------------------------------------------------- jobs


def ingest_receipts(spark: SparkSession, line_path: str, out: str, files_per_batch: int | None = None) -> None:
    """Receipt headers, item rows and rejected lines from a stream of receipt lines (no deduplication).

    One streaming query parses each micro-batch once and writes the three
    outputs into folders named by the batch id.  A batch replayed after a
    failure overwrites its own folders, so every output holds each line
    exactly once.
    """
    prepare(spark)
    lines = read_line_stream(spark, line_path, files_per_batch, dealt=False)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only rejects need the text again.
        rejected = (F.col("parse_status") != "ok") | (F.col("invalid_detail") != "")
        batch = N.receipt_lines(spread(batch)).withColumn("body", F.when(rejected, F.col("body"))).persist()
        try:
            rows = N.surviving(batch)
            outputs = {
                "receipts": rows.select("line_id", *schemas.RECEIPTS.fieldNames()),
                "items": N.explode_items(rows).select(
                    "item_id", "line_id", "position", "receipt_id", "barcode", "description",
                    "item_price", "final_price", "quantity_purchased",
                ),
                "rejects": N._rejects_of(batch),
            }
            for name, df in outputs.items():
                df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoints/receipt_lines")
        .trigger(availableNow=True)
        .start()
    )
    _run_all([query])


def ingest_users(spark: SparkSession, line_path: str, out: str, files_per_batch: int | None = None) -> None:
    """Members table from a stream of member lines: first surviving line per user id wins."""
    prepare(spark)
    lines = N.user_lines(read_line_stream(spark, line_path, files_per_batch))
    rows = N.surviving(lines).select("export_file", "line_no", *schemas.USERS.fieldNames())
    members = _emit_per_batch(
        first_seen(rows, "user_id"), "user_id", out, "users", lambda df: df.select(*_PLACE, *schemas.USERS.fieldNames())
    )
    _run_all([members, _sink(N._rejects_of(lines), f"{out}/rejects", f"{out}/_checkpoints/rejects")])


def _receipt_firsts(spark: SparkSession, line_path: str, files_per_batch: int | None, payload: list[Column]) -> DataFrame:
    lines = N.receipt_lines(read_line_stream(spark, line_path, files_per_batch))
    rows = N.surviving(lines).select("export_file", "line_no", "receipt_id", *payload)
    return first_seen(rows, "receipt_id")


def _loadable_items() -> Column:
    """Items a load would write for a receipt line: none if the receipt is quarantined."""
    keep = F.filter("items", lambda x: F.coalesce(F.char_length(x["barcode"]) <= 100, F.lit(True)))
    return F.when(C.violation_flag("receipts"), F.array().cast(f"array<{N.ITEM_STRUCT}>")).otherwise(keep)


def ingest_bad_items(spark: SparkSession, line_path: str, out: str, files_per_batch: int | None = None) -> None:
    """Item quality findings per receipt, from the first surviving line of each receipt id."""
    prepare(spark)
    bad = F.size(
        F.filter(
            _loadable_items(),
            lambda x: x["barcode"].isNull() | (F.rtrim(x["barcode"]) == "")
            | x["final_price"].isNull() | x["quantity_purchased"].isNull(),
        )
    ).cast("long")
    firsts = _receipt_firsts(spark, line_path, files_per_batch, [bad.alias("issue_count")])
    # Receipts without a finding are kept too: they may replace a later line that had some.
    query = _emit_per_batch(firsts, "receipt_id", out, "bad_items", lambda df: df.select(*_PLACE, "receipt_id", "issue_count"))
    _run_all([query])


def ingest_brand_receipts(
    spark: SparkSession, line_path: str, brands: DataFrame, out: str, files_per_batch: int | None = None
) -> None:
    """Purchase month and brand names of each receipt id's first surviving line.

    ``brands`` is the fixed brand table, joined to the barcodes of each newly
    seen receipt inside the micro-batch.
    """
    prepare(spark)
    barcodes = F.transform(_loadable_items(), lambda x: x["barcode"]).alias("barcodes")
    firsts = _receipt_firsts(spark, line_path, files_per_batch, [month_label(F.col("purchase_date")).alias("month"), barcodes])
    names = brands.select("barcode", "name").distinct()

    def shape(df: DataFrame) -> DataFrame:
        codes = df.select("receipt_id", F.explode(F.array_distinct("barcodes")).alias("barcode"))
        held = item_brands(codes, names, ("receipt_id",)).groupBy("receipt_id").agg(F.collect_set(F.struct("name")).alias("names"))
        return df.join(held, "receipt_id", "left").select(*_PLACE, "receipt_id", "month", "names")

    _run_all([_emit_per_batch(firsts, "receipt_id", out, "brand_receipts", shape)])


# ---------------------------------------------------------------- results over the sinks


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def receipts_result(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("line_id", T.LongType()), *schemas.RECEIPTS.fields])
    return _read(spark, f"{out}/receipts", schema).select(*schema.fieldNames())


def _earliest(spark: SparkSession, path: str, key: str, columns: str) -> DataFrame:
    """The earliest emission per ``key``."""
    rows = spark.read.schema(f"export_file string, line_no int, {columns}").parquet(path)
    return N.first_per_key(rows, key, rows.columns)


def users_result(spark: SparkSession, out: str) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.USERS.fields)
    return _earliest(spark, f"{out}/users", "user_id", columns).select(*schemas.USERS.fieldNames())


def bad_items_result(spark: SparkSession, out: str) -> DataFrame:
    found = _earliest(spark, f"{out}/bad_items", "receipt_id", "receipt_id string, issue_count long")
    return found.where("issue_count > 0").select("receipt_id", "issue_count")


def brand_receipts_result(spark: SparkSession, out: str) -> DataFrame:
    found = _earliest(spark, f"{out}/brand_receipts", "receipt_id", "receipt_id string, month string, names array<struct<name:string>>")
    # One row per receipt is left, so receipts are counted without telling them apart.
    return found.select(F.inline("names"), "month").groupBy(F.col("name").alias("brand_name"), "month").agg(F.count(F.lit(1)).alias("receipt_count"))

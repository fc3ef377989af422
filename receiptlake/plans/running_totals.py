"""Brand totals kept current as export files arrive.

A run reads the new files only.  For every receipt with a newer version in them
it adds what that version brings to each brand, and takes out what the version
before had brought; all other receipts stay uncounted.  Versions are kept in
the order they came, so a run writes those of changed receipts only, and the
totals themselves are a small table.  One commit record makes a run visible
with its files, so a run that was stopped is simply done again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlake.functions.amounts import amount_total, as_double, combined_total
from receiptlake.functions.values import status_key
from receiptlake.operators import normalize as N
from receiptlake.operators.brand_lines import item_brands
from receiptlake.sources.store import TableStore, new_run_id, write_table

_FILES = "export_file string"
_VERSIONS = (
    "receipt_id string, version struct<modify_ms:double,export_file:string,line_no:int>, status string, "
    "items array<struct<barcode:string,final_price:double,quantity_purchased:int>>"
)
_TOTALS = "name string, status string, receipts long, units long, counted long, priced long, spend struct<exact:decimal(38,12),other:double>"


def _read(store: TableStore, runs: list[str], table: str, schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [store.spark.read.schema(schema).parquet(store.table_path(r, table)) for r in runs])


def _written(df: DataFrame, store: TableStore, run_id: str, table: str, schema: str) -> DataFrame:
    write_table(df, store.table_path(run_id, table))
    return _read(store, [run_id], table, schema)


def newest_versions(rows: DataFrame) -> DataFrame:
    """The newest version per receipt: the latest modification, then the last in source order."""
    return rows.groupBy("receipt_id").agg(F.max(F.struct("version", "status", "items")).alias("newest")).select("receipt_id", "newest.*")


def _versions(lines: DataFrame) -> DataFrame:
    items = F.transform("items", lambda i: F.struct(i["barcode"].alias("barcode"), i["final_price"].alias("final_price"), i["quantity_purchased"].alias("quantity_purchased")))
    version = F.struct(F.col("modify_ms").cast("double").alias("modify_ms"), "export_file", "line_no")
    return N.stored_survivors(lines).where("receipt_id is not null").select(
        "receipt_id", version.alias("version"), status_key(F.col("status")).alias("status"), items.alias("items")
    )


def _brought(versions: DataFrame, brands: DataFrame) -> DataFrame:
    """What receipt versions bring to each brand name and status; ``sign`` -1 takes it out again."""
    items = versions.select("receipt_id", "sign", "status", F.inline("items"))
    lines = item_brands(items, brands, ("receipt_id", "sign", "status", "final_price", "quantity_purchased"))
    receipts = lines.groupBy("receipt_id", "sign", "name", "status").agg(
        F.sum("quantity_purchased").alias("units"), F.count("quantity_purchased").alias("counted"),
        F.count(F.col("final_price") * F.col("quantity_purchased")).alias("priced"), amount_total("final_price", "quantity_purchased").alias("spend"),
    )

    def signed(column: str, kind: str) -> Column:
        return F.when(F.col("sign") > 0, F.col(column)).otherwise(-F.col(column)).cast(kind)

    return receipts.select(
        "name", "status", F.col("sign").cast("long").alias("receipts"), *[signed(c, "long").alias(c) for c in ("units", "counted", "priced")],
        F.struct(signed("spend.exact", "decimal(38,12)").alias("exact"), signed("spend.other", "double").alias("other")).alias("spend"),
    )


def update_brand_totals(lines: DataFrame, brands: DataFrame, store: TableStore) -> str:
    """Take in the export files of ``lines`` (parsed receipt lines) that ``store`` does not know; returns the run with the totals.

    ``brands`` must stay the same between runs of one store.  Spend too large or
    fine for decimals is summed as doubles, so taking it out can leave a
    rounding error.
    """
    before = store.latest()
    runs = store.segments(before) if before else []
    files = lines.select("export_file").distinct()
    if runs:
        files = files.join(_read(store, runs, "files", _FILES), "export_file", "left_anti")
        if files.isEmpty():
            return before
    run_id = new_run_id()
    files = _written(files, store, run_id, "files", _FILES)
    new = newest_versions(_versions(lines.join(files, "export_file", "left_semi")))
    if runs:
        new = _written(new, store, run_id, "arrived", _VERSIONS)
        known = newest_versions(_read(store, runs, "versions", _VERSIONS).join(new.select("receipt_id"), "receipt_id", "left_semi"))
        newer = new.join(known.select("receipt_id", F.col("version").alias("known")), "receipt_id", "left").where("known is null or version > known").drop("known")
    else:
        newer = new
    newer = _written(newer, store, run_id, "versions", _VERSIONS)
    changes = _brought(newer.withColumn("sign", F.lit(1)), brands)
    if runs:
        replaced = known.join(newer.select("receipt_id"), "receipt_id", "left_semi").withColumn("sign", F.lit(-1))
        changes = _read(store, [before], "totals", _TOTALS).unionByName(changes).unionByName(_brought(replaced, brands))
    sums = [F.sum(c).alias(c) for c in ("receipts", "units", "counted", "priced")]
    totals = changes.groupBy("name", "status").agg(*sums, combined_total("spend").alias("spend")).where("receipts > 0")
    totals = _written(totals, store, run_id, "totals", _TOTALS)
    store.commit(run_id, "brand totals", {"totals": totals.count()}, adds_to=runs)
    return run_id


def brand_totals(store: TableStore, run_id: str) -> DataFrame:
    """Receipts, units and spend per brand name and status as of a run."""
    return _read(store, [run_id], "totals", _TOTALS).select(
        "name", "status", F.col("receipts").alias("receipt_count"),
        F.when(F.col("counted") > 0, F.col("units")).alias("units"), F.when(F.col("priced") > 0, as_double(F.col("spend"))).alias("total_spend"),
    )

"""Purchase lines delivered to brand makers: one data set per maker, without the members.

Each run writes the data sets of all makers into a new folder,
``<run>/lines/cpg_id=<maker>/``, and a commit record makes them the current
ones in place of those before.  Hand out only the folders of
:func:`current_extract`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlake.functions.amounts import amount_total, as_double, combined_total
from receiptlake.operators.brand_lines import item_brands
from receiptlake.plans.reports import LoadedTables
from receiptlake.sources.store import TableStore, new_run_id, write_table

LINE = (
    "receipt_id string, purchase_date date, status string, barcode string, description string, "
    "final_price double, quantity_purchased int"
)
_TOTALS = "cpg_id string, item_count long, receipt_count long, units long, total_spend double"


def maker_lines(t: LoadedTables) -> DataFrame:
    """Every item once for each maker that has a brand with its barcode, beside its receipt's day and status."""
    makers = t.brands.where("trim(cpg_id) <> ''").select("barcode", "cpg_id").distinct()
    items = item_brands(t.items, makers, ("receipt_id", "description", "final_price", "quantity_purchased"), ("cpg_id",))
    return items.join(t.receipts.select("receipt_id", "purchase_date", "status"), "receipt_id", "left").select(
        "receipt_id", "purchase_date", "status", "barcode", "description", "final_price", "quantity_purchased", "cpg_id"
    )


def _lines(store: TableStore, run_id: str) -> DataFrame:
    # The schema is given, or makers' ids made of digits would be read as numbers.
    return store.spark.read.schema(f"{LINE}, cpg_id string").parquet(store.table_path(run_id, "lines"))


def write_extracts(t: LoadedTables, store: TableStore, source: str) -> str:
    """Write the data sets of all makers as a new run in place of the last, with totals per maker; returns the run.

    Lines are gathered by maker before they are written, so a small maker is
    one file; adaptive execution splits a large one over many tasks.
    """
    run_id = new_run_id()
    maker_lines(t).hint("rebalance", "cpg_id").write.partitionBy("cpg_id").parquet(store.table_path(run_id, "lines"))
    receipts = _lines(store, run_id).groupBy("cpg_id", "receipt_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("quantity_purchased").alias("units"), amount_total("final_price", "quantity_purchased").alias("spend")
    )
    totals = receipts.groupBy("cpg_id").agg(
        F.sum("items").alias("item_count"), F.count("receipt_id").alias("receipt_count"), F.sum("units").alias("units"),
        as_double(combined_total("spend")).alias("total_spend"),
    )
    write_table(totals, store.table_path(run_id, "totals"))
    store.commit(run_id, source, {"lines": extract_totals(store, run_id).agg(F.coalesce(F.sum("item_count"), F.lit(0))).first()[0]})
    return run_id


def extract_totals(store: TableStore, run_id: str) -> DataFrame:
    """Items, receipts, units and spend in each maker's data set."""
    return store.spark.read.schema(_TOTALS).parquet(store.table_path(run_id, "totals"))


def current_extract(store: TableStore, cpg_id: str) -> DataFrame:
    """The current data set of one maker; empty if there is none."""
    return _lines(store, store.latest()).where(F.col("cpg_id") == cpg_id).drop("cpg_id")

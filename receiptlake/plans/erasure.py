"""Erasure of members from loaded tables.

A member's row, their receipts and the items of these receipts go from every
table, and with them the rejected lines that hold their ids.  Later loads must
not bring them back when an export names them again, so the ids are remembered,
but only as digests: none of them is left in any file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.plans import incremental as I
from receiptlake.plans import load as L
from receiptlake.sources.store import TableStore, new_run_id


def erase_members(store: TableStore, members: DataFrame) -> list[str]:
    """Write new versions of the tables of an incremental ``store`` without ``members`` (user_id).

    Ids compare as exact strings; null ids and ids without any row change
    nothing.  Returns the runs that held the tables before.  They still hold
    the members, so whoever keeps them must delete them.
    """
    before = store.latest()
    runs = store.segments(before)
    ids = members.select("user_id").where("user_id is not null").distinct()
    first = {c: I.first_rows(store, before, c) for c in schemas.COLLECTIONS}
    receipts = first["receipts"].join(ids, "user_id", "left_semi").where("receipt_id is not null").select("receipt_id").distinct()

    run_id = new_run_id()
    erased = ids.union(receipts).select(F.sha2("user_id", 256).alias("digest"))
    if (earlier := I.erased_ids(store, before)) is not None:
        erased = earlier.union(erased)
    erased = I._kept(erased.distinct(), store, run_id, "erased")
    for c in ("users", "receipts"):
        first[c] = first[c].join(ids, "user_id", "left_anti")
    first = {c: I._kept(rows, store, run_id, f"first_{c}") for c, rows in first.items()}
    I._kept(I.loaded_files(store, before), store, run_id, "loaded_files")
    # Rows that broke a rule are rejected anew from the first rows that are left.
    rejects = I.without_erased(store.read(before, "rejects").where("reason <> 'constraint'"), erased)
    dropped = store.read(before, "dropped_items").join(receipts, "receipt_id", "left_anti").select("line_id", "receipt_id", "position", "first_bad", "element")
    counts = L.write_outputs(store, run_id, L.assemble(first, rejects, dropped), store.layout(runs[-1])["receipts"][1])
    store.commit(run_id, "erasure", counts)
    return runs


def erased_rows(store: TableStore, before: dict[str, int]) -> DataFrame:
    """Rows erased from users, receipts and items since there were ``before``, and rows left."""
    left = store.counts(store.latest())
    rows = [(t, before[t] - left[t], left[t]) for t in ("users", "receipts", "items")]
    return store.spark.createDataFrame(rows, "table_name string, rows_erased long, rows_left long")

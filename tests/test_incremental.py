"""Incremental loads equal a full refresh; receipt version merges ignore arrival order."""

from __future__ import annotations

from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.plans import incremental as I
from receiptlake.plans import load as L
from receiptlake.sources import read_exports
from receiptlake.sources.exports import ExportLines
from receiptlake.sources.store import TableStore
from tests import rules_model as M
from tests.conftest import export_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_runs_equal_full_refresh(spark, data_dir, scratch_dir):
    exports = read_exports(spark, f"{data_dir}/odd")
    full = TableStore(spark, f"{scratch_dir}/full")
    L.full_refresh_load(exports, full)
    files = sorted(
        r.export_file
        for c in schemas.COLLECTIONS
        for r in exports.of(c).select("export_file").distinct().collect()
    )
    cutoffs = [files[len(files) // 3], files[2 * len(files) // 3], None]
    inc = TableStore(spark, f"{scratch_dir}/inc")
    for cutoff in cutoffs:
        counts = {r.table_name: r.row_count for r in I.incremental_load(exports, inc, until_file=cutoff).collect()}
    # A run stopped before its commit leaves no trace for readers.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch_dir}/inc/runs/99999999T000000000000-stopped/users")
    again = {r.table_name: r.row_count for r in I.incremental_load(exports, inc).collect()}
    assert again == counts
    a, b = full.latest(), inc.latest()
    for table in (*schemas.TABLES, "rejects", "dropped_items"):
        assert _rows(full.read(a, table)) == _rows(inc.read(b, table)), table
    loaded = spark.read.parquet(f"{inc.table_path(b, '_state')}/loaded_files")
    assert loaded.count() == loaded.distinct().count()


def _half(exports: ExportLines, first: bool) -> ExportLines:
    def part(df):
        cut = sorted(r.export_file for r in df.select("export_file").distinct().collect())
        mid = cut[len(cut) // 2]
        return df.where(F.col("export_file") < mid) if first else df.where(F.col("export_file") >= mid)

    return ExportLines(users=part(exports.users), brands=part(exports.brands), receipts=part(exports.receipts))


def test_version_merge_is_order_independent(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    exports = read_exports(spark, source)
    one_shot = I.upsert_receipts_latest(exports)
    late_first = I.upsert_receipts_latest(_half(exports, first=True), I.upsert_receipts_latest(_half(exports, first=False)))
    assert _rows(I.latest_receipts(one_shot)) == _rows(I.latest_receipts(late_first))
    assert _rows(I.latest_items(one_shot)) == _rows(I.latest_items(late_first))

    # Brute force: latest modifyDate wins, missing counts as oldest, ties to the later line.
    best = {}
    for line_id, export_file, line_no, row, doc in M.normalise(export_rows(spark, source, "receipts"), "receipts"):
        if row[0] is None:
            continue
        inner = M.get(doc, "modifyDate", "$date")
        ms = float(inner) if M.kind(inner) == "number" and float(inner) != 0 else None
        order = (ms is not None, ms or 0.0, export_file, line_no)
        count = best.get(row[0], (None, None, 0))[2] + 1
        if row[0] not in best or order > best[row[0]][0]:
            best[row[0]] = (order, (*row, line_id), count)
        else:
            best[row[0]] = (best[row[0]][0], best[row[0]][1], count)
    expected = sorted(((*v[1], v[2]) for v in best.values()), key=repr)
    assert _rows(I.latest_receipts(one_shot)) == expected

"""Brand totals after any order and grouping of export files equal one count over all of them."""

from __future__ import annotations

import random

from receiptlake import jobs
from receiptlake.plans import running_totals
from receiptlake.sources.store import TableStore


def test_totals_do_not_depend_on_how_files_arrive(spark, data_dir, scratch_dir):
    source = f"{data_dir}/odd"
    lines = jobs.parsed_lines(spark, source, "receipts")
    brands = jobs.loaded_tables(spark, source).brands
    files = [r.export_file for r in lines.select("export_file").distinct().collect()]
    random.Random(1).shuffle(files)
    store = TableStore(spark, f"{scratch_dir}/totals")
    third = len(files) // 3
    for arrived in (files[:third], files[: 2 * third], files[third:], files):  # files come again, and late
        run_id = running_totals.update_brand_totals(lines.where(lines.export_file.isin(arrived)), brands, store)
    assert len(store.committed_runs()) == 3
    whole = TableStore(spark, f"{scratch_dir}/whole")
    expected = running_totals.brand_totals(whole, running_totals.update_brand_totals(lines, brands, whole))
    found = running_totals.brand_totals(store, run_id)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert expected.count() > 100

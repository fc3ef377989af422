"""Loads that take export files as they arrive, and version merges of receipts.

Incremental load
    Each run finds the export files not loaded before from the file names
    alone, parses only their lines, and adds the rows of keys not seen yet in a
    run of its own; the tables are the rows of all runs since the last complete
    one.  Files normally arrive in source order, so rows already loaded stay.
    If a file arrives late, an earlier line may win its key: then the first
    rows of old and new lines are merged by the same "first in source order"
    rule and a complete new version is written, as it is after MAX_SEGMENTS
    runs.  Either way the tables equal a full refresh of every file.  One
    commit record makes a run visible, so a run stopped at any point leaves the
    previous version in force and the next run redoes exactly the unfinished
    files; with no new file nothing is written.

Receipt versions
    Re-exported receipts are merged into one current row per receipt id:
    the version with the latest modifyDate wins (missing, null or 0 counts
    as oldest; ties go to the later line in source order).  The merge is a
    ``max`` over a struct led by that version key plus a count, both
    associative and commutative, so applying files in any order and in any
    batches gives the same table.  The winning line's items travel inside
    the winning struct and replace the receipt's items.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.operators import normalize as N
from receiptlake.plans import load as L
from receiptlake.sources.exports import ExportLines
from receiptlake.sources.store import TableStore, exists, new_run_id, remove_own_folder, write_table

STATE = "_state"
#: Runs that may add to one another before everything is written anew.
MAX_SEGMENTS = 30
_FILES = "collection string, export_file string"
_ERASED = "digest string"


def _state_path(store: TableStore, run_id: str, name: str) -> str:
    return f"{store.table_path(run_id, STATE)}/{name}"


def _state(store: TableStore, runs: list[str], name: str, schema) -> DataFrame:
    """State kept by ``runs``, read with a given schema (an empty state has no files)."""
    return reduce(DataFrame.unionByName, [store.spark.read.schema(schema).parquet(_state_path(store, r, name)) for r in runs])


def loaded_files(store: TableStore, run_id: str) -> DataFrame:
    """The export files (collection, export_file) that the tables of ``run_id`` hold."""
    return _state(store, store.segments(run_id), "loaded_files", _FILES)


def erased_ids(store: TableStore, run_id: str) -> DataFrame | None:
    """Digests of ids that were erased from the tables of ``run_id`` and must not come back."""
    runs = [r for r in store.segments(run_id) if exists(store.spark, _state_path(store, r, "erased"))]
    return _state(store, runs, "erased", _ERASED) if runs else None


def without_erased(lines: DataFrame, erased: DataFrame, *ids: str) -> DataFrame:
    """``lines`` except those with an erased id in one of the columns ``ids`` or, where it is kept, in their text.

    A text may be no valid document, so it is not parsed: ids are looked for
    between its quotation marks and among its words.
    """
    quoted = F.split("body", r'["\\]')
    words = F.regexp_extract_all("body", F.lit(r"\w+"), F.lit(0))
    none = F.array().cast("array<string>")
    held = F.concat(F.array(*[F.col(c) for c in ids]), F.coalesce(quoted, none), F.coalesce(words, none)) if ids else F.concat(quoted, words)
    place = ["export_file", "line_no"]
    found = lines.select(*place, F.explode(F.array_distinct(held)).alias("id")).select(*place, F.sha2("id", 256).alias("digest"))
    return lines.join(found.join(erased, "digest", "left_semi").select(*place).distinct(), place, "left_anti")


def _new_files(exports: ExportLines, loaded: DataFrame | None, until_file: str | None) -> DataFrame:
    parts = [exports.of(c).select(F.lit(c).alias("collection"), "export_file").distinct() for c in schemas.COLLECTIONS]
    files = reduce(DataFrame.unionByName, parts)
    if until_file is not None:
        files = files.where(F.col("export_file") <= until_file)
    return files if loaded is None else files.join(loaded, ["collection", "export_file"], "left_anti")


def _of_files(exports: ExportLines, files: DataFrame) -> ExportLines:
    """Only the lines of ``files``."""
    return ExportLines(
        **{c: exports.of(c).join(files.where(F.col("collection") == c).select("export_file"), "export_file", "left_semi") for c in schemas.COLLECTIONS}
    )


def _arrives_late(files: DataFrame, loaded: DataFrame) -> bool:
    """Whether a new file comes before a loaded one of its collection in source order."""
    newest = loaded.groupBy("collection").agg(F.max("export_file").alias("newest"))
    return not files.join(newest, "collection").where(F.col("export_file") < F.col("newest")).isEmpty()


def incremental_load(
    exports: ExportLines, store: TableStore, until_file: str | None = None, buckets: int = 8
) -> DataFrame:
    """Load every export file not loaded before (only names up to ``until_file`` when given).

    Returns one row per table with its row count after the run.
    """
    spark = store.spark
    prev = store.latest()
    loaded = loaded_files(store, prev) if prev else None
    files = _new_files(exports, loaded, until_file)
    if prev and files.isEmpty():
        return _table_counts(spark, store.counts(prev))

    run_id = new_run_id()
    files = _kept(files, store, run_id, "new_files")
    lines = L.write_lines(_of_files(exports, files), store, run_id)
    erased = erased_ids(store, prev) if prev else None
    if erased is not None:
        lines["users"] = without_erased(lines["users"], erased, "user_id")
        lines["receipts"] = without_erased(lines["receipts"], erased, "user_id", "receipt_id")
    first = {c: L._first_rows(lines[c], c, stored=True) for c in schemas.COLLECTIONS}
    rejects, dropped = L.line_rejects(lines, stored=True), L._dropped(lines["receipts"], stored=True)

    runs = store.segments(prev) if prev else []
    if runs and (len(runs) >= MAX_SEGMENTS or _arrives_late(files, loaded)):
        for c in schemas.COLLECTIONS:
            merged = _state(store, runs, f"first_{c}", first[c].schema).unionByName(first[c])
            first[c] = N.first_per_key(merged, schemas.KEYS[c], first[c].columns)
        old_rejects = store.read(prev, "rejects").where(F.col("reason") != "constraint")
        rejects = old_rejects.unionByName(rejects)
        dropped = store.read(prev, "dropped_items").unionByName(dropped)
        files = loaded.unionByName(files)
        runs = []
    elif runs:
        for c in schemas.COLLECTIONS:
            key = schemas.KEYS[c]
            known = _state(store, runs, f"first_{c}", first[c].schema).select(F.col(key).alias("_known"))
            first[c] = first[c].join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")

    # State first: the tables are derived from it, read back from storage.
    first = {c: _kept(first[c], store, run_id, f"first_{c}") for c in schemas.COLLECTIONS}
    _kept(files, store, run_id, "loaded_files")
    if erased is not None and not runs:
        _kept(erased, store, run_id, "erased")
    counts = L.write_outputs(store, run_id, L.assemble(first, rejects, dropped), buckets)
    if runs:
        before = store.counts(prev)
        counts = {table: n + before[table] for table, n in counts.items()}
    store.commit(run_id, "incremental", counts, adds_to=runs)
    for c in schemas.COLLECTIONS:
        remove_own_folder(spark, store.table_path(run_id, f"lines_{c}"))
    return _table_counts(spark, counts)


def first_rows(store: TableStore, run_id: str, collection: str) -> DataFrame:
    """The first row per id behind the tables of ``run_id``, with its quarantine flag."""
    no_lines = ExportLines(*[store.spark.createDataFrame([], schemas.EXPORT_LINE_SCHEMA)] * 3)
    schema = L._first_rows(N.classified(no_lines, collection), collection, stored=True).schema
    return _state(store, store.segments(run_id), f"first_{collection}", schema)


def _kept(df: DataFrame, store: TableStore, run_id: str, name: str) -> DataFrame:
    """Write ``df`` to the run's state and read it back."""
    write_table(df, _state_path(store, run_id, name))
    return _state(store, [run_id], name, df.schema)


def _table_counts(spark, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, counts[t]) for t in schemas.TABLES], "table_name string, row_count long")


# ---------------------------------------------------------------- receipt versions


def _versioned_receipts(exports: ExportLines) -> DataFrame:
    """Surviving receipt rows with a version key, one merge-state row each."""
    return versioned(N.surviving(N.classified(exports, "receipts")))


def versioned(survivors: DataFrame) -> DataFrame:
    """Merge-state rows (version key, receipt row, items) of surviving receipt lines."""
    rows = survivors.where(F.col("receipt_id").isNotNull())
    return rows.select(
        "receipt_id",
        F.struct(
            F.struct("modify_ms", "export_file", "line_no").alias("version"),
            F.struct(*schemas.RECEIPTS.fieldNames(), "line_id").alias("row"),
            "items",
        ).alias("latest"),
        F.lit(1).cast("long").alias("versions"),
    )


def merge_versions(state: DataFrame) -> DataFrame:
    """Combine merge-state rows per receipt id: latest version wins, version counts add up."""
    return state.groupBy("receipt_id").agg(
        F.max("latest").alias("latest"), F.sum("versions").cast("long").alias("versions")
    )


def upsert_receipts_latest(exports: ExportLines, existing_state: DataFrame | None = None) -> DataFrame:
    """Merge the exports' receipt versions into ``existing_state``; returns the new merge state."""
    batch = _versioned_receipts(exports)
    if existing_state is not None:
        batch = existing_state.unionByName(batch)
    return merge_versions(batch)


def latest_receipts(state: DataFrame) -> DataFrame:
    """Current receipt rows of a merge state, with the winning line_id and the version count."""
    return state.select("latest.row.*", "versions").select(*schemas.RECEIPTS.fieldNames(), "line_id", "versions")


def latest_items(state: DataFrame) -> DataFrame:
    """Items of each receipt's winning line."""
    return N.explode_items(state.select("latest.row.line_id", "receipt_id", "latest.items")).select(
        *schemas.ITEMS.fieldNames()
    )


def merge_receipts(lines: DataFrame, store: TableStore, buckets: int = 8) -> str:
    """Merge the receipt versions of export files not merged before into the stored current receipts.

    ``lines`` are parsed and stored receipt lines.  Writes the merge state, the
    current ``receipts`` and the winners' ``items`` as one new version and
    returns its run; with no new file, the run before stays.
    """
    prev = store.latest()
    files = lines.select(F.lit("receipts").alias("collection"), "export_file").distinct()
    if prev:
        merged = _state(store, [prev], "merged_files", _FILES)
        files = files.join(merged, ["collection", "export_file"], "left_anti")
        if files.isEmpty():
            return prev
    run_id = new_run_id()
    files = _kept(files, store, run_id, "new_files")
    state = merge_versions(versioned(N.stored_survivors(lines.join(files.select("export_file"), "export_file", "left_semi"))))
    if prev:
        state = merge_versions(_state(store, [prev], "versions", state.schema).unionByName(state))
        files = merged.unionByName(files)
    state = _kept(state, store, run_id, "versions")
    _kept(files, store, run_id, "merged_files")
    store.write_bucketed(latest_receipts(state).select(*schemas.RECEIPTS.fieldNames()), run_id, "receipts", buckets)
    store.write_bucketed(latest_items(state), run_id, "items", buckets)
    store.commit(run_id, "versions", {t: store.read(run_id, t).count() for t in ("receipts", "items")})
    return run_id


def merged_receipts(store: TableStore, run_id: str) -> DataFrame:
    """Current receipts of a merge, with the winning line_id and the version count."""
    return latest_receipts(store.spark.read.parquet(_state_path(store, run_id, "versions")))

"""Full refresh of the four loaded tables from the raw exports.

Plan, per collection: parse and classify every line once → surviving lines
→ first line per key in source order (map-side combined aggregate) → flag
rows that break a key or length rule.  In ``quarantine`` mode flagged rows
go to the rejects table; in ``fail`` mode any flagged row or malformed line
stops the load before anything is written.  Tables are written into a new
run folder of a :class:`~receiptlake.sources.store.TableStore` and made
visible by one commit record, so a failed or stopped load leaves the
previous tables in force and a rerun on the same input writes the same
tables.

Receipts carry their parsed item lists through deduplication, so the items
of the kept receipt line are exploded after it without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.operators import constraints as C
from receiptlake.operators import normalize as N
from receiptlake.sources.exports import ExportLines
from receiptlake.sources.store import BUCKETED, TableStore, new_run_id, remove_own_folder, write_table

# Intermediate tables of one load, inside its run folder; removed once the run commits.
STAGING = "_staging"


class LoadFailed(RuntimeError):
    """Raised by a ``fail``-mode load that finds violations; nothing is written."""


@dataclass
class PreparedLoad:
    """Everything a load writes, as lazy DataFrames, plus the frames it caches."""

    tables: dict[str, DataFrame]
    rejects: DataFrame
    dropped: DataFrame
    cached: list[DataFrame]
    checks: DataFrame | None = None
    lines: dict[str, DataFrame] | None = None
    first: dict[str, DataFrame] | None = None

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


_EXTRA = {"users": [], "brands": [], "receipts": ["items"]}


def _first_rows(lines: DataFrame, table: str, stored: bool = False) -> DataFrame:
    """First surviving row per key, with the quarantine flag.

    The line text rides along only for flagged rows (NULL otherwise), so
    quarantine rejects need no join back to the raw lines.
    """
    key = schemas.KEYS[table]
    cols = schemas.TABLES[table].fieldNames()
    flagged = N.surviving(lines, stored).select(
        "line_id", "export_file", "line_no", *cols, *_EXTRA[table],
        C.violation_flag(table).alias("_quarantine"), "body",
    ).withColumn("_body", F.when(F.col("_quarantine"), F.col("body"))).drop("body")
    keep = ["line_id", *cols, *_EXTRA[table], "_quarantine", "_body"]
    return N.first_per_key(flagged, key, ["export_file", "line_no", *keep])


def _constraint_rejects(first: DataFrame, collection: str, table: str) -> DataFrame:
    """Reject rows for quarantined keys, with the original line text."""
    return first.where(F.col("_quarantine")).select(
        F.lit(collection).alias("collection"),
        "line_id",
        "export_file",
        "line_no",
        F.lit(None).cast("int").alias("position"),
        F.lit("constraint").alias("reason"),
        C.violation_detail(table).alias("detail"),
        F.col("_body").alias("body"),
    )


def line_rejects(lines: dict[str, DataFrame], stored: bool = False) -> DataFrame:
    """Malformed and invalid lines of all collections."""
    parts = [_line_rejects(lines[c], stored) for c in schemas.COLLECTIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _line_rejects(lines: DataFrame, stored: bool) -> DataFrame:
    return N._rejects_of(lines, stored).select(
        "collection", "line_id", "export_file", "line_no",
        F.lit(None).cast("int").alias("position"), "reason", "detail", "body",
    )


def _dropped(receipt_lines: DataFrame, stored: bool = False) -> DataFrame:
    return N.surviving(receipt_lines, stored).select(
        "line_id", "receipt_id", F.explode("dropped").alias("_d")
    ).select("line_id", "receipt_id", "_d.position", "_d.first_bad", "_d.element")


def assemble(first: dict[str, DataFrame], rejected_lines: DataFrame, dropped: DataFrame, cached=None) -> PreparedLoad:
    """Tables and rejects from the first row per key of each collection.

    ``first`` holds, per collection, the output of the first-row step (with
    the quarantine flag); ``rejected_lines`` the malformed and invalid lines.
    """
    tables = {
        c: first[c].where(~F.col("_quarantine")).select(*schemas.TABLES[c].fieldNames())
        for c in schemas.COLLECTIONS
    }
    receipts = first["receipts"].withColumn("_receipt_quarantine", F.col("_quarantine"))
    items = N.explode_items(receipts, extra=["export_file", "line_no", "_receipt_quarantine"]).withColumn(
        "_quarantine", C.violation_flag("items") | F.col("_receipt_quarantine")
    )
    tables["items"] = items.where(~F.col("_quarantine")).select(*schemas.ITEMS.fieldNames())
    # Items of a quarantined receipt go with it.
    with_receipt = F.when(F.col("_receipt_quarantine"), F.lit("receipt is quarantined"))
    item_rejects = items.where(F.col("_quarantine")).select(
        F.lit("items").alias("collection"),
        "line_id",
        "export_file",
        "line_no",
        "position",
        F.lit("constraint").alias("reason"),
        F.concat_ws("; ", F.nullif(C.violation_detail("items"), F.lit("")), with_receipt).alias("detail"),
        F.to_json(F.struct(*[c for c in schemas.ITEMS.fieldNames()])).alias("body"),
    )
    rejects = rejected_lines
    for c in schemas.COLLECTIONS:
        rejects = rejects.unionByName(_constraint_rejects(first[c], c, c))
    rejects = rejects.unionByName(item_rejects)
    return PreparedLoad(tables=tables, rejects=rejects, dropped=dropped, cached=list(cached or []))


def write_lines(exports: ExportLines, store: TableStore, run_id: str) -> dict[str, DataFrame]:
    """Parse every line once, write the result into the run folder and read it back.

    The raw text is kept only for lines a reject needs (rejected lines and
    rows that break a key or length rule).
    """
    lines = {}
    for c in schemas.COLLECTIONS:
        parsed = N.classified(exports, c).drop("doc")
        keep_body = (F.col("parse_status") != "ok") | (F.col("invalid_detail") != "") | C.violation_flag(c)
        lines[c] = _written(parsed.withColumn("body", F.when(keep_body, F.col("body"))), store.table_path(run_id, f"lines_{c}"))
    return lines


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_load(exports: ExportLines, persist: bool = True, store: TableStore | None = None, run_id: str | None = None) -> PreparedLoad:
    """Build the tables, rejects and dropped items of a full refresh.

    With a ``store`` and ``run_id`` the parsed lines, and then the first
    row per id, are written into the run folder and read back: every later
    output reads those written tables, so lineage is cut at shared storage
    and a lost executor costs a re-read, not a re-parse.  Without a store the
    same frames are cached instead (``persist``).
    """
    cached: list[DataFrame] = []
    stored = store is not None
    if stored:
        lines = write_lines(exports, store, run_id)
        staging = store.table_path(run_id, STAGING)
        first = {c: _written(_first_rows(lines[c], c, stored), f"{staging}/first_{c}") for c in schemas.COLLECTIONS}
    else:
        lines = {c: N.classified(exports, c).drop("doc") for c in schemas.COLLECTIONS}
        if persist:
            cached += [lines[c].persist(StorageLevel.MEMORY_AND_DISK) for c in schemas.COLLECTIONS]
        first = {c: _first_rows(lines[c], c) for c in schemas.COLLECTIONS}
        if persist:
            cached.append(first["receipts"].persist(StorageLevel.MEMORY_AND_DISK))
    prepared = assemble(first, line_rejects(lines, stored), _dropped(lines["receipts"], stored), cached)
    prepared.checks = _normalised_checks(lines, first, stored)
    prepared.lines, prepared.first = lines, first
    return prepared


def _normalised_checks(lines: dict[str, DataFrame], first: dict[str, DataFrame], stored: bool = False) -> DataFrame:
    """Constraint violations of the normalised rows, from the load's own parse.

    Users and brands are the first rows per id (before quarantine);
    receipts and items are every surviving line, before deduplication.  An
    item id is its line's id and the place in the list, so only items of
    repeated line ids can share one; no other item is shuffled.
    """
    receipts = N.surviving(lines["receipts"], stored)
    repeated = receipts.groupBy("line_id").count().where("count > 1").select("line_id")
    return C.check_tables(
        {
            "users": first["users"].select(*schemas.USERS.fieldNames()),
            "brands": first["brands"].select(*schemas.BRANDS.fieldNames()),
            "receipts": receipts.select(*schemas.RECEIPTS.fieldNames()),
            "items": N.explode_items(receipts),
        },
        suspects={"items": N.explode_items(receipts.join(repeated, "line_id", "left_semi"))},
    )


def write_outputs(store: TableStore, run_id: str, prepared: PreparedLoad, buckets: int) -> dict[str, int]:
    """Write the tables (receipts and items bucketed by receipt_id), rejects and dropped items."""
    counts: dict[str, int] = {}
    outputs = {**prepared.tables, "rejects": prepared.rejects, "dropped_items": prepared.dropped}
    for name, df in outputs.items():
        path = store.table_path(run_id, name)
        if name in BUCKETED:
            store.write_bucketed(df, run_id, name, buckets)
        else:
            write_table(df, path)
        counts[name] = store.spark.read.schema(df.schema).parquet(path).count()
    return counts


def full_refresh_load(
    exports: ExportLines,
    store: TableStore,
    on_violation: str = "quarantine",
    source_fingerprint: str = "",
    buckets: int = 8,
) -> DataFrame:
    """Replace users, brands, receipts and items (plus rejects) with a fresh load.

    Returns one row per table with its written row count.
    """
    if on_violation not in ("quarantine", "fail"):
        raise ValueError("on_violation must be 'quarantine' or 'fail'")
    run_id = new_run_id()
    spark = store.spark
    prepared = prepare_load(exports, store=store, run_id=run_id)
    try:
        checks = store.table_path(run_id, "checks")
        write_table(prepared.checks.coalesce(1), checks)
        if on_violation == "fail":
            _fail_on_violations(prepared, spark.read.schema(prepared.checks.schema).parquet(checks))
        counts = write_outputs(store, run_id, prepared, buckets)
        reconciliation = _reconcile(spark, prepared.lines, prepared.first, counts, stored=True)
        write_table(reconciliation.coalesce(1), store.table_path(run_id, "reconciliation"))
        store.commit(run_id, source_fingerprint, counts)
        remove_own_folder(spark, store.table_path(run_id, STAGING))
    except LoadFailed:
        for name in ("checks", STAGING, *(f"lines_{c}" for c in schemas.COLLECTIONS)):
            remove_own_folder(spark, store.table_path(run_id, name))
        raise
    finally:
        prepared.release()
    rows = [(t, counts[t]) for t in schemas.TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def _fail_on_violations(prepared: PreparedLoad, checks: DataFrame) -> None:
    """Raise before any table is written if a key or length rule is broken, duplicate keys included, or a line is malformed."""
    found = [f"{r['table_name']}.{r['column_name']} {r['rule']}={r['violations']}" for r in checks.collect()]
    malformed = prepared.rejects.where(F.col("reason") == "malformed").groupBy("collection").count().collect()
    found += [f"{r['collection']} malformed={r['count']}" for r in malformed]
    if found:
        raise LoadFailed(f"load stopped before writing: {', '.join(sorted(found))}")


def check_constraints(exports: ExportLines) -> DataFrame:
    """Key and length violations of the normalised rows, before any load.

    Receipts are checked before deduplication, so re-exported receipt ids
    show up as duplicate keys here; the load keeps the first of them.
    """
    return C.check_tables(
        {
            "users": N.normalize_users(exports),
            "brands": N.normalize_brands(exports),
            "receipts": N.normalize_receipts(exports).drop("line_id"),
            "items": N.normalize_items(exports),
        }
    )


def _reconcile(spark, lines: dict[str, DataFrame], first: dict[str, DataFrame], loaded: dict[str, int] | None = None, stored: bool = False) -> DataFrame:
    """Per table: inputs, rejected, duplicates, quarantined and loaded.

    All figures are aggregates over the parsed lines and first rows, unioned
    into one small job; only about twenty counts reach the driver.
    ``loaded`` holds written row counts when the tables exist.
    """

    def metrics(df: DataFrame, table: str, **aggs: Column) -> DataFrame:
        row = df.agg(*[a.cast("long").alias(n) for n, a in aggs.items()])
        return row.select(
            F.explode(F.array(*[F.struct(F.lit(table).alias("t"), F.lit(n).alias("m"), F.col(n).alias("v")) for n in aggs])).alias("x")
        ).select("x.*")

    survives = (F.col("parse_status") == "ok") & (F.col("invalid_detail") == "")
    parts = []
    for c in schemas.COLLECTIONS:
        parts.append(metrics(lines[c], c, input_count=F.count(F.lit(1)), rejected=F.count_if(~survives), surviving=F.count_if(survives)))
        parts.append(metrics(first[c], c, kept=F.count(F.lit(1)), quarantined=F.count_if(F.col("_quarantine"))))
    parts.append(
        metrics(
            N.surviving(lines["receipts"], stored), "items",
            input_count=F.sum("n_elements"), rejected=F.sum(F.size("dropped")), kept_all=F.sum(F.size("items")),
        )
    )
    parts.append(metrics(first["receipts"], "items", kept_first=F.sum(F.size("items"))))
    if loaded is None:
        kept = N.explode_items(first["receipts"].where(~F.col("_quarantine"))).where(~C.violation_flag("items"))
        parts.append(metrics(kept, "items", loaded=F.count(F.lit(1))))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    got: dict[tuple[str, str], int] = {(r.t, r.m): int(r.v or 0) for r in union.collect()}
    if loaded is not None:
        got[("items", "loaded")] = loaded["items"]
    rows = [
        (
            c,
            got[(c, "input_count")],
            got[(c, "rejected")],
            got[(c, "surviving")] - got[(c, "kept")],
            got[(c, "quarantined")],
            got[(c, "kept")] - got[(c, "quarantined")],
        )
        for c in schemas.COLLECTIONS
    ]
    items_loaded = got[("items", "loaded")]
    rows.append(
        (
            "items",
            got[("items", "input_count")],
            got[("items", "rejected")],
            got[("items", "kept_all")] - got[("items", "kept_first")],
            got[("items", "kept_first")] - items_loaded,
            items_loaded,
        )
    )
    return spark.createDataFrame(
        rows,
        "table_name string, input_count long, rejected long, duplicates long, quarantined long, loaded long",
    )


def load_reconciliation(exports: ExportLines) -> DataFrame:
    """Account for every input of a quarantine-mode full refresh, computed from the exports.

    For users, brands and receipts the inputs are lines; for items they are
    list elements of surviving receipt lines.  Each input lands in exactly
    one of rejected, duplicates, quarantined or loaded.
    """
    lines = {c: N.classified(exports, c).drop("doc") for c in schemas.COLLECTIONS}
    first = {c: _first_rows(lines[c], c) for c in schemas.COLLECTIONS}
    return _reconcile(exports.users.sparkSession, lines, first)

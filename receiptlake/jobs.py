"""Runnable jobs: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` is a folder with the landing tables ``user_exports``,
``brand_exports`` and ``receipt_exports`` (Parquet).  Jobs over the loaded
tables read the newest committed full-refresh load of exactly that input
(identified by a fingerprint of its files) and run the load first when
there is none, so reports always read written tables rather than parsing
the raw documents again.  Loads are kept under
``<spark.checkpoint.dir or spark.sql.warehouse.dir>/receiptlake/<source key>``.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.functions.values import utc_day
from receiptlake.operators import normalize as N
from receiptlake.operators import profiling as P
from receiptlake.plans import catalogue as C
from receiptlake.plans import erasure as E
from receiptlake.plans import extracts
from receiptlake.plans import histories as H
from receiptlake.plans import incremental as I
from receiptlake.plans import load as L
from receiptlake.plans import members as M
from receiptlake.plans import reports as R
from receiptlake.plans import offers, running_totals, scans
from receiptlake.plans import validation as V
from receiptlake.session import prepare, storage_root
from receiptlake.sources.exports import read_exports
from receiptlake.sources.store import TableStore, bucket_count, fingerprint, new_run_id, write_table
from receiptlake.streaming import ingest as S

# Bumped whenever the normalisation rules change, so earlier loads are not reused.
LOAD_RULES_VERSION = "7"


def _export_paths(source_dir: str) -> list[str]:
    base = source_dir.rstrip("/")
    return [f"{base}/{t}.parquet" for t in schemas.EXPORT_TABLES.values()]


def store_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store that holds loads of ``source_dir``."""
    key = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{storage_root(spark)}/receiptlake/{key}")


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    return f"{LOAD_RULES_VERSION}-{fingerprint(spark, _export_paths(source_dir))}"


def run_full_refresh(spark: SparkSession, source_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Load ``source_dir`` into a new committed run and return the written row counts."""
    prepare(spark)
    return L.full_refresh_load(
        read_exports(spark, source_dir),
        store_for(spark, source_dir),
        on_violation,
        source_fingerprint(spark, source_dir),
        buckets=_buckets(spark, source_dir),
    )


def _buckets(spark: SparkSession, source_dir: str) -> int:
    return bucket_count(spark, [_export_paths(source_dir)[2]])


def committed_run(spark: SparkSession, source_dir: str) -> tuple[TableStore, str]:
    """Newest committed load of exactly this input, loading it first if there is none."""
    prepare(spark)
    store = store_for(spark, source_dir)
    fp = source_fingerprint(spark, source_dir)
    run_id = store.latest(fp)
    if run_id is None:
        L.full_refresh_load(read_exports(spark, source_dir), store, "quarantine", fp, buckets=_buckets(spark, source_dir))
        run_id = store.latest(fp)
    return store, run_id


def loaded_tables(spark: SparkSession, source_dir: str) -> R.LoadedTables:
    store, run_id = committed_run(spark, source_dir)
    return R.LoadedTables(**{t: store.read(run_id, t) for t in schemas.TABLES})


def _exports(spark: SparkSession, source_dir: str):
    prepare(spark)
    return read_exports(spark, source_dir)


# ---------------------------------------------------------------- raw exports


def parsed_lines(spark: SparkSession, source_dir: str, collection: str) -> DataFrame:
    """Every line of one collection as parsed by the committed load of this input.

    Parse status, rejection detail and typed columns (receipts also carry
    their cut item lists); the raw text is kept only for rejected lines, in
    the rejects table.
    """
    store, run_id = committed_run(spark, source_dir)
    return spark.read.schema(N.line_schema(spark, collection)).parquet(store.table_path(run_id, f"lines_{collection}"))


def _survivors(spark: SparkSession, source_dir: str, collection: str) -> DataFrame:
    return N.stored_survivors(parsed_lines(spark, source_dir, collection))


def scan_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw line with its source position and parse status."""
    parts = [
        parsed_lines(spark, source_dir, c).select("collection", "line_id", "export_file", "line_no", "parse_status")
        for c in schemas.COLLECTIONS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def normalize_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per user id, the first surviving line in source order."""
    rows = _survivors(spark, source_dir, "users")
    return N.first_per_key(rows, "user_id", schemas.USERS.fieldNames()).select(*schemas.USERS.fieldNames())


def normalize_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per brand id, the first surviving line in source order."""
    rows = _survivors(spark, source_dir, "brands")
    return N.first_per_key(rows, "brand_id", schemas.BRANDS.fieldNames()).select(*schemas.BRANDS.fieldNames())


def normalize_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed receipt header per surviving line, without deduplication."""
    return _survivors(spark, source_dir, "receipts").select("line_id", *schemas.RECEIPTS.fieldNames())


def normalize_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows of every surviving receipt line, each list cut at its first malformed element."""
    return N.explode_items(_survivors(spark, source_dir, "receipts")).select(
        "item_id", "line_id", "position", "receipt_id", "barcode", "description",
        "item_price", "final_price", "quantity_purchased",
    )


def _from_load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table written by the committed full-refresh load of this input."""
    store, run_id = committed_run(spark, source_dir)
    return store.read(run_id, table)


def record_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed and invalid lines, as quarantined by the load of this input."""
    return (
        _from_load(spark, source_dir, "rejects")
        .where(F.col("reason").isin("malformed", "invalid"))
        .select("collection", "line_id", "export_file", "line_no", "reason", "detail", "body")
    )


def dropped_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item elements lost to list cuts, as recorded by the load of this input."""
    return _from_load(spark, source_dir, "dropped_items").select(
        "line_id", "receipt_id", "position", "first_bad", "element"
    )


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and length violations of the normalised rows, checked by the load before writing."""
    return _from_load(spark, source_dir, "checks").select(
        "table_name", "column_name", "rule", F.col("violations").cast("long")
    )


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_missing(_exports(spark, source_dir))


def profile_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_types(_exports(spark, source_dir))


def duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids on several surviving lines, before deduplication, and whether the copies agree."""
    return P.duplicate_ids_of({c: _survivors(spark, source_dir, c) for c in schemas.COLLECTIONS})


def receipt_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long receipts wait for a final status, per month, waiting status and final status."""
    return H.receipt_status_transitions(_survivors(spark, source_dir, "receipts"))


def monthly_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Figures of every scan month as they stood at each month end."""
    newest = parsed_lines(spark, source_dir, "receipts").agg(F.max(utc_day(F.col("exported_at")))).first()[0]
    return H.monthly_restatements(_survivors(spark, source_dir, "receipts"), newest)


def member_profile_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members whose re-exported lines disagree on state or role, with first and latest values."""
    return H.member_profile_changes(_survivors(spark, source_dir, "users"))


def export_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: line counts from the landing tables, reject counts from the load."""
    return P.file_audit(_exports(spark, source_dir), _from_load(spark, source_dir, "rejects"))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inputs, rejects, duplicates, quarantined and loaded rows of the load of this input."""
    return _from_load(spark, source_dir, "reconciliation").select(
        "table_name", *[F.col(c).cast("long") for c in ("input_count", "rejected", "duplicates", "quarantined", "loaded")]
    )


def full_refresh_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_full_refresh(spark, source_dir)


# ---------------------------------------------------------------- loaded tables


def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(loaded_tables(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


top_brands_by_receipts = _report(R.top_brands_by_receipts)
top_brand_names_by_receipts = _report(R.top_brand_names_by_receipts)
monthly_brand_ranks = _report(R.monthly_brand_ranks)
avg_spend_by_status = _report(R.avg_spend_by_status)
items_by_status = _report(R.items_by_status)
top_brand_by_spend = _report(R.top_brand_by_spend)
top_brand_by_transactions = _report(R.top_brand_by_transactions)
bad_items_per_receipt = _report(R.bad_items_per_receipt)
top_brands_in_month = _report(R.top_brands_in_month)
brand_rank_month_over_month = _report(R.brand_rank_month_over_month)
top_brand_by_spend_new_users = _report(R.top_brand_by_spend_new_users)
top_brand_by_transactions_new_users = _report(R.top_brand_by_transactions_new_users)
placeholder_items = _report(R.placeholder_items)
orphan_keys = _report(R.orphan_keys)
status_variants = _report(R.status_variants)
receipt_item_brand_lines = _report(R.receipt_lines)
brand_monthly_receipts = _report(R.brand_monthly_receipts)
brand_monthly_spend = _report(R.brand_monthly_spend)
status_summary = _report(R.status_summary)
user_receipt_summary = _report(R.user_receipt_summary)
shared_barcodes = _report(R.shared_barcodes)
item_count_mismatch = _report(R.item_count_mismatch)
approx_top_brands_by_receipts = _report(R.approx_top_brands_by_receipts)
approx_brand_monthly_receipts = _report(R.approx_brand_monthly_receipts)
monthly_top_brands_by_scan = _report(R.monthly_top_brands_by_scan)
brand_totals_known_users = _report(R.brand_totals_known_users)
stakeholder_report = _report(R.stakeholder_report)
brand_category_monthly_spend = _report(R.brand_category_monthly_spend)
points_award_latency = _report(R.points_award_latency)
member_signup_cohorts = _report(R.member_signup_cohorts)


brand_affinity = _report(C.brand_affinity)
member_brand_offers = _report(offers.member_brand_offers)
recover_item_brands = _report(C.recover_item_brands)
repeated_receipt_scans = _report(scans.repeated_receipt_scans)
barcode_price_outliers = _report(scans.barcode_price_outliers)
member_scan_sessions = _report(scans.member_scan_sessions)


def brand_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The resolved brand (group_id) of every loaded brand_id, as a stored table made once per load."""
    loads, load_id = committed_run(spark, source_dir)
    store = TableStore(spark, f"{loads.root}/brand_groups")
    run_id = store.latest(load_id)
    if run_id is None:
        run_id = new_run_id()
        groups = C.brand_groups(loads.read(load_id, "brands"))
        write_table(groups, store.table_path(run_id, "brand_groups"))
        store.commit(run_id, load_id, {"brand_groups": store.read(run_id, "brand_groups").count()})
    return store.read(run_id, "brand_groups")


def resolved_brand_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts, units and spend per real brand, catalogue entries for one brand taken together."""
    return C.resolved_brand_totals(loaded_tables(spark, source_dir), brand_groups(spark, source_dir))


def maker_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the purchase lines of every brand maker as a data set of its own, in place of the last; totals per maker."""
    loads, load_id = committed_run(spark, source_dir)
    store = TableStore(spark, f"{loads.root}/maker_extracts")
    return extracts.extract_totals(store, extracts.write_extracts(loaded_tables(spark, source_dir), store, load_id))


def spend_by_member_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts, members and spend per scan month and the state members had when scanning."""
    states = M.member_states(_survivors(spark, source_dir, "users"))
    return M.spend_by_member_state(loaded_tables(spark, source_dir).receipts, states)


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaded_tables(spark, source_dir)
    return P.profile_nulls({"users": t.users, "brands": t.brands, "receipts": t.receipts, "items": t.items})


def _stored_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame | None]:
    """Loaded tables as the stored files describe them (no declared schema imposed)."""
    store, run_id = committed_run(spark, source_dir)
    out: dict[str, DataFrame | None] = {}
    for table in schemas.TABLES:
        path = store.table_path(run_id, table)
        if not store_exists(spark, path):
            out[table] = None
            continue
        try:
            out[table] = spark.read.parquet(path)
        except AnalysisException:
            # An empty table has no data files to take a schema from.
            out[table] = store.read(run_id, table)
    return out


def store_exists(spark: SparkSession, path: str) -> bool:
    from receiptlake.sources.store import exists

    return exists(spark, path)


def list_table_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.table_columns(spark, _stored_tables(spark, source_dir))


def validate_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.validate_columns(spark, _stored_tables(spark, source_dir))


def validate_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaded_tables(spark, source_dir)
    return V.validate_queries(
        spark,
        {
            "top_brand_names_by_receipts": lambda: R.top_brand_names_by_receipts(t),
            "monthly_brand_ranks": lambda: R.monthly_brand_ranks(t),
            "avg_spend_by_status": lambda: R.avg_spend_by_status(t),
            "items_by_status": lambda: R.items_by_status(t),
            "top_brand_by_spend": lambda: R.top_brand_by_spend(t),
        },
    )


def nightly_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh, then the item quality check (a warning, never a stop), then the report."""
    steps = []
    counts = run_full_refresh(spark, source_dir).collect()
    steps.append(("full_refresh_load", "ok", ", ".join(f"{r.table_name}={r.row_count}" for r in counts)))
    t = loaded_tables(spark, source_dir)
    issues = R.bad_items_per_receipt(t).agg(F.count(F.lit(1)).alias("r"), F.sum("issue_count").alias("i")).first()
    if issues["r"]:
        steps.append(("bad_items_per_receipt", "warning", f"{issues['r']} receipts have {issues['i']} bad items"))
    else:
        steps.append(("bad_items_per_receipt", "ok", "no bad items"))
    report = R.stakeholder_report(t)
    steps.append(("stakeholder_report", "ok", f"{report.count()} report lines"))
    return spark.createDataFrame(steps, "step string, status string, detail string")


# ---------------------------------------------------------------- streaming


# Bumped whenever a streaming job's logic or output layout changes: a stream's
# checkpoint and outputs belong to one version of its query.
STREAM_VERSION = "3"


def _stream_out(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{store_for(spark, source_dir).root}/streams/v{STREAM_VERSION}/{name}"


def _landing(source_dir: str, collection: str) -> str:
    return f"{source_dir.rstrip('/')}/{schemas.EXPORT_TABLES[collection]}.parquet"


def streaming_receipt_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed receipt rows from the receipt line stream (items and rejects are side outputs)."""
    out = _stream_out(spark, source_dir, "receipt_ingest")
    S.ingest_receipts(spark, _landing(source_dir, "receipts"), out)
    return S.receipts_result(spark, out)


def streaming_user_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members table maintained from the member line stream, first line per id."""
    out = _stream_out(spark, source_dir, "user_ingest")
    S.ingest_users(spark, _landing(source_dir, "users"), out)
    return S.users_result(spark, out)


def streaming_bad_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item quality findings per receipt, kept current from the receipt line stream."""
    out = _stream_out(spark, source_dir, "bad_items")
    S.ingest_bad_items(spark, _landing(source_dir, "receipts"), out)
    return S.bad_items_result(spark, out)


def streaming_monthly_brand_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct receipts per brand name and purchase month, kept current from the receipt stream."""
    out = _stream_out(spark, source_dir, "brand_receipts")
    brands = loaded_tables(spark, source_dir).brands
    S.ingest_brand_receipts(spark, _landing(source_dir, "receipts"), brands, out)
    return S.brand_receipts_result(spark, out)


# ---------------------------------------------------------------- incremental and merge


def incremental_export_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export files not loaded before into the incremental tables; row counts after the run."""
    prepare(spark)
    store = TableStore(spark, f"{store_for(spark, source_dir).root}/incremental/v{LOAD_RULES_VERSION}")
    return I.incremental_load(read_exports(spark, source_dir), store, buckets=_buckets(spark, source_dir))


def upsert_receipts_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per receipt id, the latest modification winning, with its version count.

    Merges the versions of new export files into the stored current receipts
    and replaces the items of receipts that changed.
    """
    lines = parsed_lines(spark, source_dir, "receipts")
    store = TableStore(spark, f"{store_for(spark, source_dir).root}/current/v{LOAD_RULES_VERSION}")
    return I.merged_receipts(store, I.merge_receipts(lines, store, _buckets(spark, source_dir)))


def brand_totals_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per brand name and receipt status, kept current by adding newer receipt versions and taking out those they replace."""
    loads, load_id = committed_run(spark, source_dir)
    store = TableStore(spark, f"{loads.root}/brand_totals/v{LOAD_RULES_VERSION}")
    run_id = running_totals.update_brand_totals(parsed_lines(spark, source_dir, "receipts"), loads.read(load_id, "brands"), store)
    return running_totals.brand_totals(store, run_id)


def member_points_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every points award in order per member with the running total, from current receipt versions."""
    return M.member_points_ledger(upsert_receipts_latest(spark, source_dir))


def erase_members(spark: SparkSession, source_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """Load all exports into tables of this job's own and erase members from them, by default all inactive ones.

    Rows erased and left per table.  The tables stay under ``erasures`` in the
    source's store, where incremental loads can go on without the members.
    """
    prepare(spark)
    store = TableStore(spark, f"{store_for(spark, source_dir).root}/erasures/{new_run_id()}")
    I.incremental_load(read_exports(spark, source_dir), store, buckets=_buckets(spark, source_dir))
    before = store.counts(store.latest())
    if user_ids is None:
        members = store.read(store.latest(), "users").where("not active")
    else:
        members = spark.createDataFrame([(i,) for i in user_ids], "user_id string")
    for run_id in E.erase_members(store, members):
        store.remove_own_run(run_id)
    return E.erased_rows(store, before)

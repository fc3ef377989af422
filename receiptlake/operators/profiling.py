"""Data-quality profiles of the raw exports and of the loaded tables.

Raw profiles look at documents before defaults hide anything: which keys
are absent or explicitly null, and which JSON types each key carries.  All
counts are single aggregations (``count_if`` per field, then an unpivot),
so each profile is one pass over the data with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlake import schemas
from receiptlake.functions import documents as J
from receiptlake.operators import normalize as N
from receiptlake.sources.exports import ExportLines, classify_lines


def _objects(exports: ExportLines, collection: str) -> DataFrame:
    """Every document of a collection as (collection, doc), parsed once.

    Receipts bring the objects of their item lists along, as collection "items".
    """
    lines = classify_lines(exports.of(collection), collection).select("collection", "parse_status", "doc")
    docs = N.keep_rows(lines, F.col("parse_status") == "ok").select("collection", "doc")
    if collection != "receipts":
        return docs
    elements = F.try_variant_get(F.col("doc"), '$["rewardsReceiptItemList"]', "array<variant>")
    items = F.transform(F.filter(elements, J.is_object), lambda e: F.struct(F.lit("items").alias("collection"), e.alias("doc")))
    return docs.select(F.inline(F.concat(F.array(F.struct("collection", "doc")), F.coalesce(items, F.array()))))


def profile_missing(exports: ExportLines) -> DataFrame:
    """Per raw field the loaders read: objects examined, absent and explicit-null counts."""
    parts = []
    for source in schemas.COLLECTIONS:
        fields = [(c, f) for c in ((source, "items") if source == "receipts" else (source,)) for f in schemas.RAW_FIELDS[c]]
        aggs = []
        for i, (collection, field) in enumerate(fields):
            here, value = F.col("collection") == collection, J.member(F.col("doc"), field)
            aggs += [
                F.count_if(here).alias(f"o{i}"),
                F.count_if(here & value.isNull()).alias(f"a{i}"),
                F.count_if(here & J.is_json_null(value)).alias(f"n{i}"),
            ]
        rows = [
            F.struct(
                F.lit(collection).alias("collection"), F.lit(field).alias("field"), F.col(f"o{i}").alias("object_count"),
                F.col(f"a{i}").alias("absent_count"), F.col(f"n{i}").alias("null_count"),
            )
            for i, (collection, field) in enumerate(fields)
        ]
        parts.append(_objects(exports, source).agg(*aggs).select(F.inline(F.array(*rows))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profile_types(exports: ExportLines) -> DataFrame:
    """JSON types seen per top-level key, with counts; more than one non-null type is inconsistent."""
    parts = []
    for collection in schemas.COLLECTIONS:
        docs = _objects(exports, collection)
        entries = docs.select(
            "collection", F.explode(F.try_variant_get(F.col("doc"), "$", "map<string,variant>"))
        )
        parts.append(entries.select("collection", F.col("key").alias("field"), J.json_type(F.col("value")).alias("json_type")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("collection", "field", "json_type").agg(F.count(F.lit(1)).alias("row_count"))


_KEY = {"users": "user_id", "brands": "brand_id", "receipts": "receipt_id"}


def duplicate_ids(exports: ExportLines) -> DataFrame:
    """Ids on two or more surviving lines, with how many distinct versions the copies hold."""
    return duplicate_ids_of({c: N.surviving(N.classified(exports, c)) for c in schemas.COLLECTIONS})


def duplicate_ids_of(survivors: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_ids` over given surviving lines per collection."""
    parts = []
    for collection in schemas.COLLECTIONS:
        rows = survivors[collection]
        key = _KEY[collection]
        values = F.struct(*schemas.TABLES[collection].fieldNames())
        grouped = (
            rows.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.count(F.lit(1)).alias("line_count"),
                F.count_distinct(values).alias("version_count"),
                F.min_by("line_id", F.struct("export_file", "line_no")).alias("first_line_id"),
            )
            .where(F.col("line_count") >= 2)
        )
        parts.append(
            grouped.select(
                F.lit(collection).alias("collection"), F.col(key).alias("id"),
                F.col("line_count").cast("long"), F.col("version_count").cast("long"), "first_line_id",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_file_audit(exports: ExportLines) -> DataFrame:
    """Per export file: lines, and how many were loaded, malformed or invalid."""
    parts = []
    for collection in schemas.COLLECTIONS:
        lines = N.classified(exports, collection)
        malformed = F.col("parse_status") != "ok"
        invalid = ~malformed & (F.col("invalid_detail") != "")
        parts.append(
            lines.groupBy("collection", "export_file").agg(
                F.min("exported_at").alias("exported_at"),
                F.count(F.lit(1)).alias("line_count"),
                F.count_if(~malformed & ~invalid).alias("ok_count"),
                F.count_if(malformed).alias("malformed_count"),
                F.count_if(invalid).alias("invalid_count"),
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "collection", "export_file", "exported_at",
        *[F.col(c).cast("long") for c in ("line_count", "ok_count", "malformed_count", "invalid_count")],
        "first_line_no", "last_line_no",
    )


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and blank counts for every column of the given tables (blank: strings only)."""
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for i, f in enumerate(fields):
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(F.rtrim(F.col(f.name)) == "").alias(f"b{i}"))
        totals = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"n{i}").cast("long").alias("null_count"),
                        (F.col(f"b{i}") if isinstance(f.dataType, T.StringType) else F.lit(None)).cast("long").alias("blank_count"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
        parts.append(
            totals.select(F.lit(table).alias("table_name"), F.col("row_count").cast("long"), rows.alias("r")).select(
                "table_name", "r.column_name", "row_count", "r.null_count", "r.blank_count"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def file_audit(exports: ExportLines, rejects: DataFrame) -> DataFrame:
    """Per export file: lines, and how many were loaded, malformed or invalid.

    Line counts come from the landing tables (no parsing); malformed and
    invalid counts from the rejects table of a load of the same lines, both
    aggregated per file before they are joined.
    """
    parts = []
    for collection in schemas.COLLECTIONS:
        parts.append(
            exports.of(collection).groupBy("export_file").agg(
                F.min("exported_at").alias("exported_at"),
                F.count(F.lit(1)).alias("line_count"),
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
            ).select(F.lit(collection).alias("collection"), "*")
        )
    files = parts[0].unionByName(parts[1]).unionByName(parts[2])
    per_file = (
        rejects.where(F.col("reason").isin("malformed", "invalid"))
        .groupBy("collection", "export_file")
        .agg(
            F.count_if(F.col("reason") == "malformed").alias("malformed_count"),
            F.count_if(F.col("reason") == "invalid").alias("invalid_count"),
        )
    )
    joined = files.join(per_file, ["collection", "export_file"], "left")
    malformed = F.coalesce("malformed_count", F.lit(0)).cast("long")
    invalid = F.coalesce("invalid_count", F.lit(0)).cast("long")
    return joined.select(
        "collection", "export_file", "exported_at", F.col("line_count").cast("long").alias("line_count"),
        (F.col("line_count") - malformed - invalid).cast("long").alias("ok_count"),
        malformed.alias("malformed_count"), invalid.alias("invalid_count"),
        "first_line_no", "last_line_no",
    )

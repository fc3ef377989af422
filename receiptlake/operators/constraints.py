"""Key and length rules of the loaded tables.

Parquet tables cannot enforce a primary key or a VARCHAR length, so the
rules are checked as data: a per-row flag for the rules that can be judged
row by row (NULL key, over-long string), and an aggregate for duplicate
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlake import schemas


def row_violations(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, condition) for every per-row rule of ``table``."""
    key = schemas.KEYS[table]
    rules = [(key, "null_key", F.col(key).isNull())]
    for column, limit in schemas.MAX_LENGTHS[table].items():
        rules.append((column, "too_long", F.coalesce(F.char_length(column) > limit, F.lit(False))))
    return rules


def violation_flag(table: str) -> Column:
    """True when a row breaks a per-row rule (it is quarantined by the load)."""
    flag = F.lit(False)
    for _, _, cond in row_violations(table):
        flag = flag | cond
    return flag


def violation_detail(table: str) -> Column:
    """Text naming the per-row rules a row breaks."""
    limits = schemas.MAX_LENGTHS[table]
    parts = []
    for column, rule, cond in row_violations(table):
        text = f"{column} is NULL" if rule == "null_key" else f"{column} longer than {limits[column]}"
        parts.append(F.when(cond, F.lit(text)))
    return F.concat_ws("; ", *parts)


def check_table(df: DataFrame, table: str, suspects: DataFrame | None = None) -> DataFrame:
    """Violations of one table: (table_name, column_name, rule, violations), non-zero only.

    Per-row rules are counted in one pass.  Duplicate keys are counted from a
    per-key aggregate, which combines on the map side, so a key repeated on
    a large share of the rows costs one row per task before the shuffle.
    ``suspects`` are the rows whose key can repeat at all, where fewer than all.
    """
    key = schemas.KEYS[table]
    rules = row_violations(table)
    counts = df.select(
        *[F.count_if(cond).alias(f"{rule}:{column}") for column, rule, cond in rules]
    )
    per_row = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"`{rule}:{column}`").alias("violations"))
                    for column, rule, _ in rules
                ]
            )
        ).alias("v")
    ).select("v.*")
    dupes = (
        (df if suspects is None else suspects).where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        .select(F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("rule"), "violations")
    )
    return (
        per_row.unionByName(dupes)
        .where(F.col("violations") > 0)
        .select(F.lit(table).alias("table_name"), "column_name", "rule", F.col("violations").cast("long"))
    )


def check_tables(tables: dict[str, DataFrame], suspects: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations of every table in ``tables`` (name → DataFrame)."""
    parts = [check_table(df, name, (suspects or {}).get(name)) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

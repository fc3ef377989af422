"""Which catalogue entries are one brand, which brands sell together, and whose the unmatched items are.

The brand catalogue names many brands more than once: under several ids, with
names in different spelling, or with a barcode that two entries share.  The
plain brand reports repeat or lose items for such entries; the reports here
resolve them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlake.functions.amounts import amount_total, as_double, combined_total
from receiptlake.operators.brand_lines import BROADCAST_BRAND_ROWS, item_brands
from receiptlake.plans.reports import LoadedTables
from receiptlake.session import checkpointed

#: Brand names of one receipt that are paired in one task; those of larger receipts are split.
PAIRED_NAMES = 256

# ---------------------------------------------------------------- one brand under several entries


def _links(brands: DataFrame) -> DataFrame:
    """(brand_id, link): the barcode and the name of every brand row, where they say anything."""
    name = F.trim(F.upper("name"))
    keys = F.array(
        F.when(F.trim("barcode") != "", F.concat(F.lit("barcode "), "barcode")),
        F.when(name != "", F.concat(F.lit("name "), name)),
    )
    return brands.select("brand_id", F.explode(F.array_compact(keys)).alias("link"))


def brand_groups(brands: DataFrame) -> DataFrame:
    """(brand_id, group_id): rows that share a barcode or a name, directly or through others, form one group.

    ``group_id`` is the group's smallest brand_id.  In every round each group
    joins the smallest group it shares a barcode or name with; chains of such
    steps are followed to their ends by doubling, so long chains of links take
    few rounds.
    """
    links = checkpointed(_links(brands))
    groups = checkpointed(brands.select("brand_id", F.col("brand_id").alias("group_id")))
    while True:
        placed = links.join(groups, "brand_id").select("link", "group_id").distinct()
        smallest = placed.groupBy("link").agg(F.min("group_id").alias("joins"))
        steps = placed.join(smallest, "link").groupBy("group_id").agg(F.min("joins").alias("joins")).where("joins < group_id")
        steps = checkpointed(steps)
        if steps.isEmpty():
            return groups
        while True:
            further = steps.select(F.col("group_id").alias("joins"), F.col("joins").alias("end"))
            longer = checkpointed(steps.join(further, "joins", "left").select("group_id", F.coalesce("end", "joins").alias("joins"), "end"))
            steps = longer.drop("end")
            if longer.where("end is not null").isEmpty():
                break
        groups = checkpointed(groups.join(steps, "group_id", "left").select("brand_id", F.coalesce("joins", "group_id").alias("group_id")))


def resolved_brand_totals(t: LoadedTables, groups: DataFrame) -> DataFrame:
    """Receipts, units and spend per resolved brand, every item counted once.

    All rows with one barcode are in one group, so a barcode leads to a single
    group.  Amounts are first added up per group and receipt, which makes the
    number of receipts a plain count.
    """
    known = t.brands.join(groups, "brand_id")
    names = known.groupBy("group_id").agg(
        F.min_by("name", F.when(F.trim("name") != "", F.col("brand_id"))).alias("brand_name"), F.count(F.lit(1)).alias("brand_count")
    )
    barcodes = known.where(F.trim("barcode") != "").select("barcode", "group_id").distinct()
    lines = item_brands(t.items, barcodes, ("receipt_id", "final_price", "quantity_purchased"), ("group_id",))
    receipts = lines.groupBy("group_id", "receipt_id").agg(
        F.sum("quantity_purchased").alias("units"), amount_total("final_price", "quantity_purchased").alias("spend")
    )
    totals = receipts.groupBy("group_id").agg(
        F.count("receipt_id").alias("receipt_count"), F.sum("units").alias("units"), combined_total("spend").alias("spend")
    )
    none = F.lit(0).cast("long")
    return names.join(totals, "group_id", "left").select(
        "group_id", "brand_name", "brand_count",
        F.coalesce("receipt_count", none).alias("receipt_count"),
        F.coalesce("units", none).alias("units"),
        F.coalesce(as_double(F.col("spend")), F.lit(0.0)).alias("total_spend"),
    )


# ---------------------------------------------------------------- brands bought together


def pairs_within(rows: DataFrame, group: str, columns: tuple[str, ...], paired_rows: int = PAIRED_NAMES) -> DataFrame:
    """Every two rows of a group side by side, in both orders: ``columns`` with the endings _a and _b.

    The rows of a very large group are dealt to blocks by their first
    column, and each row is compared with one block at a time, so its pairs
    are spread over many tasks.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / paired_rows).cast("int").alias("blocks"))
    rows = rows.join(sizes, group)
    left = rows.select(group, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), *[F.col(c).alias(f"{c}_a") for c in columns])
    right = rows.select(group, F.pmod(F.xxhash64(columns[0]), F.col("blocks")).cast("int").alias("block"), *[F.col(c).alias(f"{c}_b") for c in columns])
    return left.join(right, [group, "block"])


def brand_affinity(t: LoadedTables, paired_names: int = PAIRED_NAMES) -> DataFrame:
    """Pairs of brand names bought on one receipt through different items, with their lift.

    Lift is how often the two are together over how often they would be by
    chance.  Items are combined per receipt and name before names are paired.
    """
    names = t.brands.where("name is not null").select("barcode", "name").distinct()
    carried = item_brands(t.items, names, ("receipt_id", "item_id"))
    held = carried.where("receipt_id is not null").groupBy("receipt_id", "name").agg(F.count(F.lit(1)).alias("n"), F.min("item_id").alias("item"))
    one_item = (F.col("n_a") == 1) & (F.col("n_b") == 1) & (F.col("item_a") == F.col("item_b"))
    together = (
        pairs_within(held, "receipt_id", ("name", "n", "item"), paired_names).where((F.col("name_a") < F.col("name_b")) & ~one_item)
        .groupBy(F.col("name_a").alias("brand_a"), F.col("name_b").alias("brand_b")).agg(F.count(F.lit(1)).alias("receipts_together"))
    )
    single = held.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count_distinct("receipt_id")).first()[0]
    return (
        together.join(single.select(F.col("name").alias("brand_a"), F.col("n").alias("receipts_a")), "brand_a")
        .join(single.select(F.col("name").alias("brand_b"), F.col("n").alias("receipts_b")), "brand_b")
        .select(
            "brand_a", "brand_b", "receipts_together", "receipts_a", "receipts_b",
            (F.col("receipts_together").cast("double") * total / (F.col("receipts_a").cast("double") * F.col("receipts_b"))).alias("lift"),
        )
    )


# ---------------------------------------------------------------- items without a brand


# Letters and digits in a row, or any other character by itself.
_WORDS = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd} ]"


def _compared(text: str):
    """Upper case, with single spaces between words and none around."""
    return F.trim(F.regexp_replace(F.upper(text), " +", " "))


def names_in_texts(texts: DataFrame, names: DataFrame, limit: int = BROADCAST_BRAND_ROWS) -> DataFrame:
    """(text, name): the longest of ``names`` (name) that stands in each of ``texts`` (text), the earliest among equals.

    A name stands in a text where no letter or digit touches it.  All words
    of such a name are words of the text, so every name is filed under the one
    of its words that fewest names have, and only texts with that word are
    searched for it.  Texts without any name are left out.
    """
    words = names.select("name", F.explode(F.array_distinct(F.regexp_extract_all("name", F.lit(_WORDS), F.lit(0)))).alias("word"))
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    index = words.join(spread, "word").groupBy("name").agg(F.min(F.struct("names", F.negative(F.length("word")), "word")).alias("rarest")).select("name", "rarest.word")
    if names.count() <= limit:
        index = F.broadcast(index)
    searched = texts.select("text", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_WORDS), F.lit(0)))).alias("word"))
    quoted = F.concat(F.lit(r"\Q"), F.replace("name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    place = F.regexp_instr("text", F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])")))
    # Most candidates fail the plain search, which needs no pattern.
    found = searched.join(index, "word").where(F.contains("text", "name")).withColumn("place", place).where("place > 0")
    best = F.max(F.struct(F.length("name").alias("length"), F.negative("place").alias("early"), "name"))
    return found.groupBy("text").agg(best.alias("best")).select("text", "best.name")


def recover_item_brands(t: LoadedTables) -> DataFrame:
    """Brand names found in the descriptions of items whose barcode is missing or unknown to the catalogue.

    Equal descriptions are searched once.
    """
    barcodes = t.brands.where("barcode is not null").select("barcode").distinct()
    if t.brands.count() <= BROADCAST_BRAND_ROWS:
        barcodes = F.broadcast(barcodes)
    lost = t.items.where("description is not null").join(barcodes, "barcode", "left_anti").withColumn("text", _compared("description"))
    names = t.brands.select(_compared("name").alias("name")).where("name <> ''").distinct()
    found = names_in_texts(lost.select("text").distinct(), names)
    return lost.join(found, "text").select(
        "receipt_id", F.element_at(F.split("item_id", "-"), -1).cast("int").alias("position"), "barcode", "description", F.col("name").alias("brand_name")
    )

"""Resolved brands, brands bought together and recovered brands, against plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from receiptlake.plans import catalogue as C
from receiptlake.plans.reports import LoadedTables


def _tables(spark, brands=(), items=()) -> LoadedTables:
    """Made-up brands (brand_id, barcode, name) and items (item_id, receipt_id, barcode, description, price, quantity)."""
    return LoadedTables(
        users=None,
        brands=spark.createDataFrame(list(brands), "brand_id string, barcode string, name string"),
        receipts=None,
        items=spark.createDataFrame(
            list(items), "item_id string, receipt_id string, barcode string, description string, final_price double, quantity_purchased int"
        ),
    )


def _resolved(brands) -> dict[str, str]:
    """Union-find over barcodes and names."""
    parent = {b[0]: b[0] for b in brands}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen: dict = {}
    for brand_id, barcode, name in brands:
        for kind, value in (("barcode", barcode), ("name", name and name.upper().strip(" "))):
            if value and value.strip(" "):
                other = root(seen.setdefault((kind, value), brand_id))
                mine = root(brand_id)
                parent[max(mine, other)] = min(mine, other)
    return {b: root(b) for b in parent}


def test_brand_groups_follow_chains_and_match_union_find(spark):
    rng = random.Random(3)
    chain = [(f"c{k:03}", f"{k // 2}", f"chain {(k + 1) // 2} ") for k in rng.sample(range(120), 120)]
    loose = [(f"r{k:03}", rng.choice([None, "", " ", *"abcdefghijklm"]), rng.choice([None, " ", *(f"Name {x}" for x in range(60)), "NAME 7 "])) for k in range(60)]
    brands = chain + loose
    groups = {r.brand_id: r.group_id for r in C.brand_groups(_tables(spark, brands).brands).collect()}
    assert groups == _resolved(brands)
    assert {groups[b] for b, _, _ in chain} == {"c000"}


def test_items_of_a_brand_with_several_entries_count_once(spark):
    brands = [("b1", "111", None), ("b2", "111", " Acme"), ("b3", "222", "ACME "), ("b4", None, " "), ("b5", "", None)]
    items = [
        ("1-0", "r1", "111", None, 2.5, 2), ("1-1", "r1", "222", None, 1.0, 1), ("2-0", "r2", "111", None, None, 3),
        ("3-0", "r3", "999", None, 5.0, 1), ("3-1", "r3", "", None, 5.0, 1), ("3-2", "r3", None, None, 5.0, 1),
    ]
    t = _tables(spark, brands, items)
    rows = {tuple(r) for r in C.resolved_brand_totals(t, C.brand_groups(t.brands)).collect()}
    assert rows == {("b1", " Acme", 3, 2, 6, 6.0), ("b4", None, 1, 0, 0, 0.0), ("b5", None, 1, 0, 0, 0.0)}


@pytest.mark.parametrize("paired_names", [256, 2])
def test_brand_pairs_need_two_items(spark, paired_names):
    rng = random.Random(5)
    brands = [(f"b{k}", str(k // 2), f"n{k % 7}") for k in range(16)] + [("x", "3", None), ("y", None, "n1")]
    items = [(f"{k}-0", f"r{rng.randrange(12)}", rng.choice([None, "77", *map(str, range(8))]), None, 1.0, 1) for k in range(70)] + [("z-0", "lone", "0", None, 1.0, 1)]
    names = defaultdict(set)
    for _, barcode, name in brands:
        if barcode and name:
            names[barcode].add(name)
    held = defaultdict(lambda: defaultdict(set))
    for item, receipt, barcode, *_ in items:
        for name in names.get(barcode, ()):
            held[receipt][name].add(item)
    single, together = defaultdict(int), defaultdict(int)
    for carried in held.values():
        for name in carried:
            single[name] += 1
        for a, b in combinations(sorted(carried), 2):
            together[a, b] += len(carried[a] | carried[b]) > 1
    expected = {(a, b, n, single[a], single[b], round(n * len(held) / single[a] / single[b], 9)) for (a, b), n in together.items() if n}
    found = C.brand_affinity(_tables(spark, brands, items), paired_names).collect()
    assert {(*r[:5], round(r.lift, 9)) for r in found} == expected and len(found) == len(expected)


def test_recovered_brands_match_a_search_for_every_name(spark):
    names = ["Acme", "ACME  Gold ", "gold", "Old", "C++", "a.b", r"back\Eslash", "Été", "***", "", None, "7 UP", "GOLD BAR", "BAR ACME", "milk"]
    brands = [(f"b{k}", "123" if k == 0 else None, n) for k, n in enumerate(names)]
    texts = [
        "acme gold bar", "goldacme old", "ACME-GOLD", "xC++ c++y", "C++, a.b", "aXb", r"a back\eslash", "l'été", "étés", "buy *** now", "7   up", "17 UP",
        "gold bar acme", "bar acme gold", "", " ", None, "MILK milk", "goldgold gold", "item not found", "acme", "old gold",
    ]
    items = [(f"9-{k}", "r", rng, text, 1.0, 1) for k, (text, rng) in enumerate(zip(texts * 3, [None] * len(texts) + ["999"] * len(texts) + ["123"] * len(texts), strict=True))]

    def compared(text):
        return re.sub(" +", " ", text.upper()).strip(" ")

    expected = []
    for item, _, barcode, text, *_ in items:
        hits = []
        for name in {compared(n) for n in names if n and n.strip()}:
            if text and barcode != "123":
                place = re.search(rf"(?<![^\W_]){re.escape(name)}(?![^\W_])", compared(text))
                hits += [(-len(name), place.start(), name)] if place else []
        if hits:
            expected.append((int(item.split("-")[1]), barcode, text, min(hits)[2]))
    found = [(r.position, r.barcode, r.description, r.brand_name) for r in C.recover_item_brands(_tables(spark, brands, items)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and len(expected) > 20

"""Corpus operators against plain re-computations on small tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from receiptlake.llm import decontaminate, language, licenses, neighbours, packing, quality, shards, simhash, substrings, tokens

COLUMNS = "doc_id long, text string, lang string, score string, removed string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def made_up(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('abcdefg')}{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain, null, empty, blank, repeated, near-copied, accented and very long texts."""
    base = made_up(1, 120)
    return [
        base, base, base.replace("a1", "a2", 1), None, "", " \n\t ", "One", "two Words", "Ünï çødé   ２ 中文 text",
        made_up(2, 50) + " " + base[:400], "again " * 80, "Cc BY all rights  reserved. General Public License",
        made_up(3, 300_000, 10**9), *[made_up(k, 90) for k in range(10, 30)],
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, "mine", "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable over at most two differing bits, by comparing everything."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_brute_force(documents, texts, nothing):
    found = by_id(simhash.near_duplicates(documents))
    prints = {k: fingerprint(t) for k, t in enumerate(texts)}
    assert {k: r["fingerprint"] % (1 << 64) for k, r in found.items()} == prints
    assert {k: r["component_id"] for k, r in found.items()} == components(prints)
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("paired", [0, 64])
def test_near_links_connect_all_close_fingerprints(spark, monkeypatch, paired):
    """Long posting lists are linked without pairing, with the same groups."""
    monkeypatch.setattr(simhash, "PAIRED_LIST", paired)
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for _ in range(6):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(value)
    prints = dict(enumerate(sorted(values)))
    signed = {k: v - (1 << 64) if v >> 63 else v for k, v in prints.items()}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long"))
    from receiptlake.llm.components import connected_components

    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    groups = Counter(frozenset(k for k in prints if roots.get(signed[k], signed[k]) == root) for root in {roots.get(v, v) for v in signed.values()})
    expected = components(prints)
    assert set(groups) == {frozenset(k for k in prints if expected[k] == g) for g in set(expected.values())}


def repeated(texts, window):
    words = {k: (t or "").encode().split() for k, t in enumerate(texts)}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for k, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out[k] = (len(w), len(gone), hashlib.sha256(b" ".join(x for j, x in enumerate(w) if j not in gone)).hexdigest())
    return out


@pytest.mark.parametrize("common", [0, 5000])
def test_repeated_passages_match_brute_force(documents, texts, nothing, monkeypatch, common):
    monkeypatch.setattr(substrings, "COMMON", common)
    found = by_id(substrings.find_repeats(documents))
    assert {k: (r["n_words"], r["n_removed"], r["kept_sha256"]) for k, r in found.items()} == repeated(texts, 35)
    assert found[0]["n_removed"] == 120
    assert substrings.find_repeats(nothing).count() == 0


def test_long_texts_are_cut_with_every_window_once(monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK", 300)
    text = made_up(4, 400).encode()
    words = text.split()
    windows = [(number + i, w[i : i + 35]) for number, part in substrings._parts(text, 35) for w in [part.split()] for i in range(len(w) - 34)]
    assert windows == [(i, words[i : i + 35]) for i in range(len(words) - 34)]


def test_benchmark_passages_match_brute_force(spark, documents, texts, nothing, monkeypatch):
    items = [(1, texts[0][40:200]), (2, texts[15]), (2, texts[16]), (3, "two words"), (4, None), (5, " "), (None, texts[17]), (60, texts[0].upper())]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = [(str(i), tuple(w[s : s + 13])) for i, t in items if i is not None for w in [folded(t)] if w for s in range(max(1, len(w) - 12))]
    expected = {}
    for k, text in enumerate(texts):
        words, hit, found = folded(text), set(), set()
        if len(words) < 10_000:
            for item, window in windows:
                for s in range(len(words) - len(window) + 1):
                    if tuple(words[s : s + len(window)]) == window:
                        hit |= set(range(s, s + len(window)))
                        found.add(item)
        expected[k] = (len(words), len(hit), sorted(found))
    near = []
    for size in (decontaminate.ITEMS_BYTES, 300):  # one block of items, several blocks
        monkeypatch.setattr(decontaminate, "ITEMS_BYTES", size)
        found = by_id(decontaminate.judged(decontaminate.find_passages(documents, table)))
        assert {k: (r["n_words"], r["n_hit"], r["item_ids"]) for k, r in found.items()} == expected
        near.append({k: r["near_item_ids"] for k, r in found.items()})
        rows = [(None, texts[0]), (None, texts[0]), (1, texts[0]), (1, texts[1]), (1, None)]
        unnamed = decontaminate.judged(decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), table)).collect()
        assert sorted(((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in unnamed)) == sorted((i or 0, *(expected[0][:2] if t else (0, 0))) for i, t in rows)
    assert near[0] == near[1]
    assert found[15]["contaminated"] and not found[20]["contaminated"]
    assert found[7]["near_item_ids"] == ["3"]
    assert decontaminate.find_passages(nothing, table).count() == 0
    assert {r["n_hit"] for r in decontaminate.judged(decontaminate.find_passages(documents, table.limit(0))).collect()} == {0}


def test_license_phrases_and_notices(spark, documents, texts, nothing):
    found = by_id(licenses.scan_licenses(documents))
    assert {k: r["n_words"] for k, r in found.items()} == {k: len(folded(t)) for k, t in enumerate(texts)}
    assert (found[11]["places"], found[11]["base_labels"], found[11]["score"]) == ([0, 2, 5], ["cc-by", "gpl", "reserved"], 1.0)
    assert found[3]["labels"] == [] and found[3]["score"] == 0
    assert licenses.scan_licenses(nothing).count() == 0


def test_license_notices_are_found_across_lines_and_not_in_scattered_words(spark):
    wrapped = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\r\npurpose with or without fee is hereby granted, provided that",
    }
    around = [f"{made_up(k, k)}\n{notice}\n{made_up(k + 1, 70)}" for k in range(0, 120, 7) for notice in wrapped.values()]
    scattered = [" ".join(f"{w} {made_up(k, 100)}" for k, w in enumerate(text.split())) for _, text in licenses.TEMPLATES if "General Public License" not in text]
    rows = spark.createDataFrame(list(enumerate(around + scattered)), "doc_id long, text string")
    found = by_id(licenses.scan_licenses(rows))
    assert [found[k]["labels"] for k in range(len(around))] == [[label] for _ in range(0, 120, 7) for label in wrapped]
    assert {(*found[k]["labels"], found[k]["score"]) for k in range(len(around), len(found))} == {(0.0,)}


def test_license_findings_stay_with_their_row(spark):
    notice = licenses.TEMPLATES[0][1]
    alone = licenses.scan_licenses(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    rows = spark.createDataFrame([(None, notice), (None, "no notice here"), (7, "nor here"), (7, notice), (7, notice), (8, None)], "doc_id long, text string")
    found = Counter((r.doc_id, r.n_words, tuple(r.labels), r.score) for r in licenses.scan_licenses(rows).collect())
    held = (alone.n_words, tuple(alone.labels), alone.score)
    assert held[1] and found == Counter({(None, *held): 1, (None, 3, (), 0.0): 1, (7, 2, (), 0.0): 1, (7, *held): 2, (8, 0, (), 0.0): 1})


def test_a_repeated_query_is_answered_once(spark):
    vectors = [(k, [float(k), 1.0]) for k in range(1, 30)] + [(0, [0.5, 1.0]), (0, [0.5, 1.0]), (0, [9.0, 1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(k, k, k - 0.5) for k in range(1, 11)]


def test_set_similarity_join_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(30)]
    templates = [(f"t{k}", " ".join(rng.sample(vocabulary, rng.randint(2, 12)))) for k in range(12)]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(80)]
    rows = spark.createDataFrame([(k, f"x\n{line}\n") for k, line in enumerate(lines)], "doc_id long, text string")
    found = by_id(licenses.scan_licenses(rows, templates, 0.75))
    for k, line in enumerate(lines):
        expected = set()
        for label, t in templates:
            size = licenses.STRETCH * len(t.split())
            stretches = [set(line.split()[i : i + size]) for i in range(len(line.split()))]
            if any(len(set(t.split()) & stretch) >= 0.75 * len(t.split()) for stretch in stretches):
                expected.add(label)
        assert set(found[k]["labels"]) == expected


def test_token_counts_and_packed_ids_match_the_tokenizers(documents, texts, nothing):
    byte, word = tokens.load_tokenizer("byte_bpe_50k.json"), tokens.load_tokenizer("word_bpe_49k.json")
    found = by_id(tokens.count_tokens(documents, "byte_bpe_50k.json"))
    assert {k: r["n_tokens"] for k, r in found.items()} == {k: len(byte.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    pieces = packing.pack(documents, "word_bpe_49k.json").collect()
    encoded = [[*word.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    for r in pieces:
        ids = encoded[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) == (r["length"], r["ids_crc32"])
    filled = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 4096
    assert len(filled) == -(-sum(filled.values()) // 4096)
    assert packing.pack(nothing, "word_bpe_49k.json").count() == 0


def test_odd_characters_are_counted_and_encoded_as_by_the_tokenizers():
    alphabet = " \n\t 　\x1c\x7fabZ09.,!'<|>éÀßÿ÷×Σς中́ﬁ"
    rng = random.Random(6)
    made = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3000)] + ["a<|endoftext|> b", " <|startoftext|>"]
    byte, word = tokens.load_tokenizer("byte_bpe_50k.json"), tokens.load_tokenizer("word_bpe_49k.json")
    counted, packed = tokens.Pieces("byte_bpe_50k.json", True, len), tokens.Words("word_bpe_49k.json")
    for text, b, w in zip(made, byte.encode_batch(made), word.encode_batch(made, add_special_tokens=False), strict=True):
        assert sum(sum(block) for block in counted.of(text)) == len(b.ids)
        assert b"".join(x for block in packed.of(text) for x in block) == np.array(w.ids, "<u4").tobytes()


def test_plan_places_every_length_once_and_fills_sequences():
    rng = np.random.default_rng(2)
    lengths = np.bincount(np.clip(rng.lognormal(6, 1, 20_000).astype(int), 1, 4096), minlength=4097)
    lengths[0] = 0
    for histogram in (lengths, np.zeros(4097, np.int64), np.eye(1, 4097, 4096, dtype=np.int64)[0]):
        plan = packing.plan_sequences(histogram)
        assert not plan.left.any() and (plan.next_rank == histogram).all()
        least = -(-int((histogram * np.arange(4097)).sum()) // 4096)
        assert least <= plan.sequences <= least * 1.005 + 1


def test_heaviest_configuration_is_optimal():
    rng = np.random.default_rng(3)
    for _ in range(20):
        weights = rng.random(9) * (rng.random(9) < 0.7)
        chosen = packing.heaviest_configuration(weights)
        best = [0.0]
        for c in range(1, 10):
            best.append(max([best[c - 1], *(best[c - k] + weights[k - 1] for k in range(1, c + 1))]))
        assert (chosen * np.arange(1, 10)).sum() <= 9 and np.isclose(chosen @ weights, best[-1])


def test_shards_are_even_and_overflow_is_limited(spark, nothing):
    rows = spark.range(1003).selectExpr("id as doc_id", "'mine' as shard", "'x' as other")
    found = shards.assign_shards(rows, 7).collect()
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(7)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert sum(r["shard"] != r["home_shard"] for r in found) < 200
    assert {r["doc_id"]: r["shard"] for r in found} == {r["doc_id"]: r["shard"] for r in shards.assign_shards(rows.repartition(9), 7).collect()}
    assert shards.assign_shards(nothing, 7).count() == 0


def test_neighbours_match_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 12)).astype(np.float32)
    vectors[100:180] = vectors[0]  # equal vectors tie
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    bad = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11), (904, [float("inf")] * 12), (905, [1.0] * 5)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").repartition(3)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id > 899")).collect()
    right = total = 0
    exact = vectors.astype(np.float64)
    for q in range(0, 600, 50):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        distance[q] = np.inf
        expected = np.lexsort((np.arange(600), distance))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(np.isclose(m[2], distance[m[1]], rtol=1e-12) for m in mine)
        right += len({m[1] for m in mine} & set(expected.tolist()))
        total += 10
    assert right / total >= 0.9
    assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == 0), key=lambda r: r["rank"])] == list(range(100, 110))
    assert {r["query_id"] for r in found} == set(range(0, 600, 50))
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_language_model_codes_bytes_and_finds_the_language(spark, documents, nothing):
    rng = random.Random(8)
    def speak(lang, n):
        return " ".join("".join(rng.choices({"xx": ["ka", "lo", "mi"], "yy": ["sé", "tu", "ra"]}[lang], k=3)) for _ in range(n))
    rows = [(k, speak(lang, 30), lang) for k in range(60) for lang in ("xx", "yy")] + [(99, None, "xx"), (98, "kalo", None)]
    trees = language.train(spark.createDataFrame(rows, "id long, text string, lang string"))
    # Over all next bytes of any context, chances sum to one.
    symbols = trees.symbol.max() + 1
    assert np.allclose(np.exp2(-trees.bits.reshape(2, -1, symbols)).sum(2), 1, atol=1e-3)
    texts = [speak(lang, 5) for lang in ("xx", "yy") * 20] + [None, "", "12 !", speak("yy", 400_000)]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(language.identify(asked, trees))
    assert [found[k]["lang_pred"] for k in range(44)] == ["xx", "yy"] * 20 + ["und"] * 3 + ["yy"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify(documents, language.train(nothing.withColumnRenamed("doc_id", "id"))).collect()} == {"und"}


def test_code_lengths_do_not_depend_on_blocks(monkeypatch, spark):
    rows = [(k, made_up(k, 40), "en") for k in range(30)]
    trees = language.train(spark.createDataFrame(rows, "id long, text string, lang string"))
    texts = [made_up(k, 30).encode() for k in range(5)] + [b"", b"a"]
    whole = trees.code_lengths(texts)
    monkeypatch.setattr(language, "BLOCK", 7)
    assert np.allclose(trees.code_lengths(texts), whole)
    assert np.allclose(np.vstack([trees.code_lengths([t]) for t in texts]), whole)


def test_quality_is_learned_and_defined_for_odd_texts(spark, documents, texts, nothing):
    rows = [(k, made_up(k, 40) if k % 3 else made_up(k, 40).replace(" ", "&&& ")) for k in range(300)]
    table = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(900, 1), (201, None), (202, 7), (None, 1)], "doc_id long, quality int")
    model = quality.train(table, labels)
    found = by_id(quality.score(table, model))
    assert sum((found[k]["score"] >= 0.5) == (k % 3 > 0) for k in range(200, 300)) >= 97
    scores = {r["doc_id"]: r["score"] for r in quality.score(documents, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values()) and scores[3] == scores[4]
    assert quality.train(table, labels.limit(0)) is None
    assert {r["score"] for r in quality.score(documents, None).collect()} == {0.5}
    assert quality.score(nothing, model).count() == 0


def test_corpus_jobs_run_on_small_tables(spark, data_dir):
    """Accuracy on documents that are held out from learning."""
    from receiptlake.llm import jobs

    folder = os.path.join(data_dir, "sf0.01")
    true = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in jobs.identify_languages(spark, folder).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == true[r["doc_id"]] for r in held]) > 0.97
    marks = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in jobs.score_quality(spark, folder).collect() if r["held_out"] and r["doc_id"] in marks]
    assert np.mean([r["predicted"] == marks[r["doc_id"]] for r in held]) > 0.95


def staged(spark, folder, rows, benchmark=None):
    """What each comparing stage of the pipeline keeps of ``rows`` (doc_id, text), applied one after another."""
    import corpus_pipeline

    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.remove_repeated_passages, corpus_pipeline.remove_benchmark_leaks):
        docs = stage(spark, docs, str(folder))
        seen.append(Counter((r["doc_id"], r["text"]) for r in docs.collect()))
    return seen


def test_pipeline_keeps_one_of_repeated_rows_with_its_text(spark, tmp_path):
    import corpus_pipeline

    one, two, three, shared = made_up(1, 90), made_up(2, 90), made_up(3, 90), made_up(4, 40)
    # Id 7 is repeated with the same text, id 8 with another one.
    rows = [(7, one), (7, one), (7, one), (9, one), (8, two), (8, f"{three} {shared}"), (10, f"{shared} {made_up(5, 90)}")]
    kept = Counter([(7, one), (8, two), (8, three), (10, made_up(5, 90))])
    near, cut, _ = staged(spark, tmp_path, rows)
    assert near == Counter([(7, one), *rows[4:]])
    assert cut == kept
    # By itself, the removal of passages returns as many rows as it is given.
    alone = corpus_pipeline.remove_repeated_passages(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert Counter((r["doc_id"], r["text"]) for r in alone.collect()) == Counter([(7, ""), (7, ""), (7, ""), (9, ""), *list(kept)[1:]])


def test_documents_without_an_id_are_compared_like_others(spark, tmp_path):
    from receiptlake.llm import jobs

    one, two, three, leaked, shared = (made_up(k, 90) for k in range(1, 6))
    rows = [(None, one), (None, one), (5, one), (None, two), (None, two), (None, f"{three} {shared}"), (6, f"{shared} {made_up(6, 90)}"), (None, leaked)]
    near, cut, clean = staged(spark, tmp_path, rows, leaked)
    assert near == Counter([(5, one), (None, two), *rows[5:]])
    assert cut == Counter([(5, one), (None, two), (None, three), (6, made_up(6, 90)), (None, leaked)])
    assert clean == cut - Counter([(None, leaked)])
    found = Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in jobs.remove_repeated_passages(spark, str(tmp_path)).collect())
    expected = repeated([text for _, text in rows], 35)
    assert found == Counter((doc_id, *expected[k]) for k, (doc_id, _) in enumerate(rows))


def test_pipeline_keeps_columns_and_applies_its_decisions(spark, tmp_path):
    import corpus_pipeline

    good = [made_up(k, 90) for k in range(40)]
    rows = [(k, t) for k, t in enumerate(good)] + [(100, good[0]), (101, good[1].replace(" ", "&&& ")), (102, good[2] + " " + made_up(70, 60)), (103, None)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or ""), "mine", 5) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long, score string, removed int")
    junk = [(k, made_up(k, 60).replace(" ", "&&& ")) for k in range(200, 240)]
    more = spark.createDataFrame([(k, t, "en", "s", len(t), "mine", 5) for k, t in junk], docs.schema)
    docs.union(more).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100)) for k, _ in rows[:40] + junk], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, good[5][:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        seen.append({r["doc_id"]: r for r in kept.collect()})
    assert 101 not in seen[0] and 3 in seen[0] and not seen[0].keys() & {k for k, _ in junk}
    assert 100 not in seen[1] and 0 in seen[1]
    assert seen[2][2]["text"] == "" and seen[2][102]["text"] == made_up(70, 60) and seen[2][7]["text"] == good[7]
    assert seen[2][102]["n_chars"] == len(made_up(70, 60)) and seen[2][7]["score"] == "mine"
    assert 5 not in seen[3] and 6 in seen[3]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(seen[3])

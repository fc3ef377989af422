"""License notices in documents: fixed phrases, and an exact set-similarity join with notice templates.

The join finds every stretch of consecutive words that holds at least
CONTAINMENT of a template's distinct words.  Line breaks do not matter, as
notices are often wrapped; a stretch is STRETCH times as long as the template,
so that words scattered over a long text are no notice.

Texts are cut into overlapping blocks that hold every such stretch whole.  Words
are put in one global order, rarest in the corpus first.  A block that contains
enough of a template must share one of the template's few rarest words (prefix
filter), must have enough words (length filter), and the words left after the
first shared one must suffice (position filter); only in blocks that pass are
the stretches compared.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlake.llm.storage import checkpointed

#: Phrases that mark a license wherever their words stand one after another.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Usual wordings of license notices.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal"),
]
CONTAINMENT = 0.9
#: Words a notice may take up for each word of its template: room for names, comment marks and insertions.
STRETCH = 2

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text in order: digits, letters and all characters beyond ASCII, with A-Z folded."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _UPPER.lower()), _BETWEEN_WORDS), "")


def _among(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _phrase_starts(found: Column) -> Column:
    """Word numbers at which a phrase begins."""
    def begins(i: Column) -> Column:
        alike = F.lit(False)
        for phrase in PHRASES:
            same = F.lit(True)
            for k, word in enumerate(phrase.split()):
                same = same & F.coalesce(F.get(found, i + k) == word, F.lit(False))
            alike = alike | same
        return alike

    firsts = _among(sorted({p.split()[0] for p in PHRASES}))
    return F.when(F.arrays_overlap(found, firsts), F.filter(F.sequence(F.lit(0), F.size(found) - 1), begins)).otherwise(F.array().cast("array<int>"))


def template_words(documents: DataFrame, templates: list[tuple[str, str]], containment: float) -> tuple[list[str], DataFrame]:
    """All template words, rarest in ``documents`` first, and the templates as sorted word numbers with the overlap they need and their stretch."""
    spark = documents.sparkSession
    texts = spark.createDataFrame([(k, label, text) for k, (label, text) in enumerate(templates)], "template int, label string, text string")
    split = texts.select("template", "label", words(F.col("text")).alias("all")).withColumn("words", F.array_distinct("all")).collect()
    every = sorted({w for row in split for w in row["words"]})
    seen = documents.select(F.explode(F.array_intersect(words(F.col("text")), _among(every))).alias("word")).groupBy("word").count()
    counts = dict(seen.collect())
    ordered = sorted(every, key=lambda w: (counts.get(w, 0), w))
    rows = [
        (r["template"], r["label"], sorted(ordered.index(w) for w in r["words"]), math.ceil(containment * len(r["words"]) - 1e-9), STRETCH * len(r["all"]))
        for r in split if r["words"]
    ]
    return ordered, spark.createDataFrame(rows, "template int, label string, words array<int>, least int, stretch int")


def matching_blocks(blocks: DataFrame, templates: DataFrame, step: int) -> DataFrame:
    """``blocks`` joined with the ``templates`` that a stretch beginning in their first ``step`` words contains enough of.

    A block has ``at``, the number of its first word; ``numbers``, its words as
    word numbers (-1: in no template); and ``tokens``, the sorted distinct ones.
    Adds ``label``, ``template``, ``contained``, the share of the template's
    words in the fullest stretch, and ``place``, the number of its first word.
    """
    shortest = templates.agg(F.min("least")).first()[0] or 1
    prefixes = templates.select("*", F.posexplode(F.slice("words", F.lit(1), F.size("words") - F.col("least") + 1)).alias("before", "word"))
    probes = blocks.where(F.size("tokens") >= shortest).select(
        "*", F.posexplode(F.slice("tokens", F.lit(1), F.size("tokens") - shortest + 1)).alias("passed", "word")
    )
    rest = F.least(F.size("words") - F.col("before"), F.size("tokens") - F.col("passed"))
    shared = F.size(F.array_intersect("tokens", "words"))
    first = F.array_min(F.array_intersect("tokens", "words")) == F.col("word")  # a pair meets once
    # The fullest stretch can always begin with a word of the template.
    begins = F.filter(F.sequence(F.lit(0), F.least(F.size("numbers"), F.lit(step)) - 1), lambda i: F.array_contains("words", F.get("numbers", i)))
    held = F.transform(begins, lambda i: F.struct(F.size(F.array_intersect(F.slice("numbers", i + 1, F.col("stretch")), "words")).alias("n"), i.alias("i")))
    return (
        probes.join(F.broadcast(prefixes), "word")  # as many rows as the templates have words, at most
        .where((F.size("tokens") >= F.col("least")) & (rest >= F.col("least")))
        .where(first & (shared >= F.col("least")))
        .withColumn("fullest", F.array_max(held))
        .where(F.col("fullest.n") >= F.col("least"))
        .withColumn("contained", F.col("fullest.n") / F.size("words"))
        .withColumn("place", F.col("at") + F.col("fullest.i"))
        .drop("word", "passed", "before", "words", "least", "stretch", "fullest")
    )


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """License findings of every row of ``documents`` (doc_id, text); rows without a doc_id or with the same one stay apart.

    Returns n_words; ``places``, the word numbers where a phrase begins;
    ``base_labels`` of those phrases; ``notices``, the matching stretches
    with label, share of the template's words and first word number; ``labels`` of both, sorted and
    distinct; and ``score``: 1 for a phrase, else the largest share found, else
    0.  A null text counts as empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered, known = template_words(texts, templates, containment)
    needed = known.collect()
    rare = sorted({ordered[w] for r in needed for w in r["words"][: len(r["words"]) - r["least"] + 1]})
    step = max([r["stretch"] for r in needed], default=1)

    worded = texts.withColumn("words", words(F.col("text")))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(step))
    blocks = F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice("words", at + 1, F.lit(2 * step)).alias("found")))
    blocks = F.filter(blocks, lambda block: F.arrays_overlap(block["found"], _among(rare)))
    scanned = checkpointed(worded.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),  # stays as it is written here
        F.size("words").cast("long").alias("n_words"),
        _phrase_starts(F.col("words")).alias("places"),
        F.transform(_phrase_starts(F.col("words")), lambda i: F.get("words", i)).alias("firsts"),
        F.when(F.arrays_overlap("words", _among(rare)), blocks).alias("blocks"),
    ))
    by_first = F.create_map(*[F.lit(x) for phrase, label in PHRASES.items() for x in (phrase.split()[0], label)])
    numbers = F.transform("found", lambda w: (F.array_position(_among(ordered), w) - 1).cast("int"))
    read = scanned.select("row_id", F.explode("blocks").alias("block")).select("row_id", "block.*").select("row_id", "at", numbers.alias("numbers"))
    tokens = F.array_sort(F.array_distinct(F.filter("numbers", lambda k: k >= 0)))
    notices = matching_blocks(read.withColumn("tokens", tokens), known, step)
    notices = notices.groupBy("row_id").agg(F.collect_set(F.struct("label", "contained", "place")).alias("notices"))
    base = F.array_sort(F.array_distinct(F.transform("firsts", lambda w: by_first[w])))
    found = F.coalesce("notices", F.array().cast(notices.schema["notices"].dataType))
    return (
        scanned.join(notices, "row_id", "left")
        .select("doc_id", "n_words", "places", base.alias("base_labels"), found.alias("notices"))
        .withColumn("labels", F.array_sort(F.array_union("base_labels", F.transform("notices", lambda n: n["label"]))))
        .withColumn("score", F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: n["contained"])), F.lit(0.0))))
    )

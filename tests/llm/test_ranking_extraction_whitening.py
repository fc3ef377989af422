"""Ranked search, page extraction and whitening against plain re-computations.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from receiptlake.llm import extraction, ranking, whitening
from tests.llm.test_corpus_operators import folded, made_up


def ranked(documents, queries, k=10):
    """Every document scored for every query."""
    counts = [(doc_id, Counter(folded(text))) for doc_id, text in documents]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n, words = len(counts), sum(c.total() for _, c in counts)
    spread = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in folded(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("limits", [{}, {"SEGMENT_ROWS": 7, "QUERIES_BYTES": 400}, {"SEGMENT_WORDS": 50, "LONG_QUERY": 2}])
def test_ranking_matches_scoring_everything(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    rng = random.Random(8)
    texts = [made_up(k, rng.choice([0, 3, 20, 200]), 12) for k in range(70)]
    documents = [(k, t) for k, t in enumerate(texts)] + [(5, texts[4]), (200, texts[9]), (None, texts[10]), (201, None), (202, " .,"), (203, "Ünï 中文 x"), (204, "A1 a1 A1")]
    queries = [(k, made_up(k, 1 + 3 * k, 15)) for k in range(12)] + [(50, None), (51, "..."), (52, "nowhere"), (None, "ünï 中文 a1"), (3, "b2 b2 c3")]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = [tuple(r) for r in ranking.rank(table, asked).collect()]
    assert sorted(found, key=repr) == sorted(ranked(documents, queries), key=repr)
    assert ranking.rank(table, asked.limit(0)).collect() == [] == ranking.rank(table.limit(0), asked).collect()


def test_text_of_an_article_without_what_surrounds_it():
    page = """<html><body class="has-sidebar"><form id=all><div class="page ad-free"><header><h1>Site</h1></header><!-- <p>not this -->
      <article class=post><header class="entry-header"><h1>A &amp;lt; title</h1></header><p>One <a href=x title="a > b">li</a>nk,<br>two<p title=it's>don't
      stop</p><ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table><div class="share-buttons">Share</div><script>"</p>"</script>
      <section id="comments"><article class="comment">First!</article></section></article><aside>More</aside></div></form><footer>&copy;"""
    assert extraction.Page(page).text(set()) == "A &lt; title\n\nOne link, two\n\ndon't stop\n\na\n\nb\n\n1 2\n\n3"
    assert extraction.Page("<main><p>x</main><p>y").text(set()) == "x"
    assert extraction.Page("a < b <b>c</b>d<p>e</p").text(set()) == "a < b cd\n\ne"
    assert extraction.Page("<div>" * 3000 + "deep").text(set()) == "deep"


def test_what_a_site_repeats_is_deleted(spark):
    def page(k: int, title: str, body: str) -> str:
        # Nothing but its recurrence says that the list is no part of the text.
        return f"<title>{title}</title><div id=x{k}><ul><li>Home<li>News</ul></div><div id=main><h2>{title}</h2><p>{body}<p>As ever.</div>"

    rows = [(k, f"https://Site.example/{k}", page(k, f"Title {k}", f"Body {k}")) for k in range(8)]
    rows += [(20 + k, f"http://site.example:80/copy/{k}", page(k, "Copied", "Same")) for k in range(9)]  # one article at many addresses
    rows += [(40, "https://small.example/", page(0, "Alone", "here")), (41, None, page(0, "No", "site")), (42, "https://site.example/null", None), (43, "not a url", "")]
    rows += [rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extraction.extract_text(pages.withColumn("site", pages.url).withColumn("template", pages.url)).collect()
    text = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows) and text[3] == "Title 3\n\nBody 3\n\nAs ever."
    assert all(text[20 + k] == "Copied\n\nSame\n\nAs ever." for k in range(9))
    assert text[40] == "Home\n\nNews\n\nAlone\n\nhere\n\nAs ever." and text[41].startswith("Home") and text[42] == text[43] == ""
    assert extraction.extract_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_are_eigenvectors(size):
    rng = np.random.default_rng(size)
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    for values in (rng.random(size), np.repeat(2.0, size), np.round(3 * rng.random(size)), np.where(np.arange(size) < size // 2, 0, 1e6 * rng.random(size))):
        matrix = rotation @ np.diag(values) @ rotation.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.components(matrix)
        scale = max(1, values.max())
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-12 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12) and np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * scale)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(9)
    good = (rng.standard_normal((200, 5)) @ rng.standard_normal((5, 5))).astype("f4").astype(float)
    rows = [(k, v.tolist()) for k, v in enumerate(good)] + [(900, good[0].tolist()), (3, good[1].tolist())]
    odd = [(901, None), (902, []), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [float("nan")] * 5), (905, [float("inf")] * 5), (906, [1.0, 2.0]), (907, [1e30] * 5)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = whitening.whiten(vectors, 3).collect()
    assert Counter(r["vec_id"] for r in found) == Counter({i: 3 for i, _ in rows} | {3: 6})
    x = np.floor(64 * good).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    for r in found:
        if r["vec_id"] < 900 and r["vec_id"] != 3:
            row, k = x[r["vec_id"]], -r["component"]
            assert r["n"] == n and r["deviation"] == ((n * row - total) ** 2).sum()
            assert abs(abs(r["whitened"]) - abs((row - total / n) @ directions[:, k]) / values[k] ** 0.5) < 1e-9
            assert abs(r["explained"] - values[k] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9
    same = whitening.whiten(vectors.where("vec_id in (0, 900)")).collect()
    assert {(r["whitened"], r["explained"], r["n"], r["deviation"]) for r in same} == {(None, 0.0, 1, 0)}
    assert whitening.whiten(vectors.limit(0)).collect() == []

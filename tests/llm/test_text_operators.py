"""Operators on single texts and pages, against small brute-force versions and invented odd rows."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import additive_quality, centroid_language, fraction_sketch, line_blocks, url_filter
from tarmac.llm.shingles import shingle_hashes

# Invented rows: null and empty texts, white space only, repeated rows, one long text, other scripts.
ODD_TEXTS = [None, "", " \n\t", "one", "One  TWO three four", "a b c d e f g", "A b c d e f g", "é à ü ß ñ ó x",
             "word " * 30_000, "日本語 の 文章 です ね はい", "a b c\x1fd e f g h"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", 0, "clash", -1.0) for i, t in enumerate(ODD_TEXTS)]
    rows += [(5, ODD_TEXTS[5], "en", "s", 0, "clash", -1.0), (None, "no id at all here now", "en", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "lang_pred string, quality_score double")


def _shingles(text):
    low = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 0))} or ({tuple(words)} if words else set())


def test_shingle_hashes_tell_the_same_sets_apart_as_word_tuples():
    hashes = list(shingle_hashes(pa.array(ODD_TEXTS)))
    for i, a in enumerate(ODD_TEXTS):
        assert len(hashes[i]) == len(_shingles(a))
        for j, b in enumerate(ODD_TEXTS):
            assert len(np.intersect1d(hashes[i], hashes[j])) == len(_shingles(a) & _shingles(b))


def test_fingerprints_edit_every_text_with_the_next_one(spark, odd_documents):
    import hashlib

    rows = fraction_sketch.fingerprint_documents(odd_documents, chunks=3).collect()
    assert len(rows) == odd_documents.count()
    texts = sorted(((r.doc_id, r.text or "") for r in odd_documents.collect()),
                   key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = []
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        tail = len(text) // 3
        edited = text[:len(text) - tail] + following[:tail]
        expected.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in rows) == sorted(expected)
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[5] == prints[6] and prints[0] == prints[1] == prints[2] == "" != prints[3]


def test_sketches_estimate_resemblance_and_containment():
    words = [f"w{i}" for i in range(6000)]
    book, page, other = next(iter([list(shingle_hashes(pa.array([" ".join(words), " ".join(words[:600]),
                                                                 " ".join(words[3000:] + ["x"] * 9)])))]))
    a, b, c = (fraction_sketch.sketch(x) for x in (book, page, other))
    assert fraction_sketch.containment(b, a) == 1.0
    assert fraction_sketch.resemblance(a, c) == pytest.approx(0.5, abs=0.06)
    assert (fraction_sketch.decode(fraction_sketch.encode(a)) == a).all()
    assert set(fraction_sketch.merge(a, b)) == set(a)


def test_fingerprints_of_an_empty_table(odd_documents):
    assert fraction_sketch.fingerprint_documents(odd_documents.limit(0)).count() == 0


# An invented page without an article element, with unclosed tags.
PLAIN_PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div id="cookie-notice">We use cookies</div>
<ul class="menu"><li><a href=a>A</a><li><a href=b>B</a></ul><div class="content"><h1>Title &amp; more</h1><p>First text with a
few words in it, <a href=z>linked</a> and long enough.<p>Short.</p><div class=ad>Buy now</div><p>Last &eacute; a < b.</p></div>
<div class="comments"><p>I liked it very much, a long comment of many words.</p></div><footer>(c)</footer></body></html>"""


def test_main_text_without_and_with_an_article_element():
    assert line_blocks.main_text(PLAIN_PAGE) == (
        "Title & more\n\nFirst text with a few words in it, linked and long enough.\n\nShort.\n\nLast é a < b.")
    marked = "<nav>x</nav><p>teaser</p><article><h1>H</h1><p>a<br>b<script>c</script></p><aside>d</aside>e</article><p>f"
    assert line_blocks.main_text(marked) == "H\n\na b\n\ne"


def test_long_text_beside_a_small_article_is_kept():
    story = [f"Paragraph {i} of the story, which stands in plain elements and is long enough to be the main text." for i in range(9)]
    page = f"<article><h2>Teaser</h2><p>Read this too.</p></article><div>{''.join(f'<div>{p}</div>' for p in story)}</div><p>ok"
    assert line_blocks.main_text(page).split("\n\n")[-10:-1] == story
    long_article = "<div>Share</div><article>" + "".join(f"<p>{p}</p>" for p in story) + "<aside>x</aside><p>End.</p></article><p>Top"
    assert line_blocks.main_text(long_article).split("\n\n") == [*story, "End."]


@pytest.mark.parametrize("page,text", [(None, ""), ("", ""), ("plain", "plain"), ("<p>a</p><script>x", "a"), ("<", "<"),
                                       ("<nav>menu<article><p>t</p></article>", "t"), ("<!-- open", "")])
def test_main_text_of_broken_pages(page, text):
    assert line_blocks.main_text(page) == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>é</p>", "y"), (None, "u", "", "z")],
                                  "page_id long, url string, html string, text string")
    rows = line_blocks.extract_main_text(pages).collect()
    assert sorted((str(r.page_id), r.text, r.n_chars) for r in rows) == [("1", "", 0), ("1", "é", 1), ("None", "", 0)]


def test_url_rules_and_model(spark):
    urls = ["https://a.ORG/x", "http://www.example.org/es/1", "http://example.org/en/12?q#f", "http://notorg/x", "http://example.org",
            "https://m.shop.com/fr/1", "https://shop.com/de/", "https://grand-casino.example.net/en/4", "https://blog.weather.example.net/en/4",
            None, "no address", "ftp://"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = {r.page_id: r for r in rows}
    assert [(got[i].rule, got[i].verdict) for i in (0, 1, 2, 5, 6)] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    assert [got[i].rule for i in (3, 4, 7, 8, 9, 10, 11)] == [None] * 7
    assert (got[7].verdict, got[8].verdict) == ("block", "allow")
    assert [(got[i].host, got[i].path) for i in (0, 2, 4, 9, 10)] == [
        ("a.org", "/x"), ("example.org", "/en/12"), ("example.org", ""), ("", ""), ("", "")]


def test_language_held_out_accuracy_and_odd_rows(spark, sf001, odd_documents):
    from tarmac.llm.jobs import document_languages

    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.98
    found = centroid_language.identify(odd_documents, centroid_language.train(odd_documents)).collect()
    assert len(found) == odd_documents.count() and found[0].asDict().keys() == {*odd_documents.columns, "lang_score", "lang_rejected"}
    assert all(r.lang_pred == "und" and r.lang_rejected for r in found if not (r.text or "").strip())
    empty = odd_documents.limit(0)
    assert centroid_language.identify(empty, centroid_language.train(empty)).count() == 0


def test_quality_held_out_accuracy_and_odd_rows(spark, sf001, odd_documents):
    from tarmac.llm.jobs import document_quality

    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, sf001).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows]) > 0.95
    labels = spark.createDataFrame([(5, 1), (8, 0), (3, None), (None, 1)], "doc_id long, quality int")
    model = additive_quality.train(additive_quality.measured(odd_documents), labels)
    scored = additive_quality.score(odd_documents, model).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.quality_score <= 1 for r in scored)
    nothing = additive_quality.train(additive_quality.measured(odd_documents), labels.limit(0))
    assert {r.quality_score for r in additive_quality.score(odd_documents, nothing).collect()} == {0.5}


def test_clustering_a_language_keeps_few_copies_of_its_vectors():
    """Gram counts made up for the test."""
    import tracemalloc

    n = 1000
    counts = np.random.default_rng(0).integers(0, 3, (n, centroid_language.DIMENSIONS)).astype(np.uint32)
    table = pa.table({"doc_id": range(n), "counts": [row.tobytes() for row in counts], "lang": ["x"] * n})
    tracemalloc.start()
    try:
        found = centroid_language._centroids(table, np.ones(centroid_language.DIMENSIONS, np.float32))
        assert tracemalloc.get_traced_memory()[1] < 2.5 * counts.nbytes
    finally:
        tracemalloc.stop()
    assert len(found) == centroid_language.CENTROIDS

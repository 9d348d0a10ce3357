"""Shared lines, repeated passages and token alignments against brute-force versions over invented texts."""

import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import bin_completion, centroid_language, line_blocks, line_dedup, periodic_runs, token_alignment
from tarmac.llm.common_prefixes import CommonPrefixes


# -- lines ---------------------------------------------------------------------------

@pytest.fixture(scope="module")
def lined():
    """Invented texts whose lines differ in case and white space, some shared by two, three or many documents."""
    draw = random.Random(5)
    shared = [f"A line number {i} of medium length" for i in range(12)] + ["exactly 20 letters!!", "only 19 letters !!!", "é" * 20, "é" * 19]
    rows = []
    for i in range(60):
        lines = [draw.choice([str.upper, str, str.lower])(draw.choice(shared[:4 + i % 12])) + draw.choice(["", " ", "\t\r"]) for _ in range(4)]
        rows.append((i * 7, "\n".join([*lines, f"own line of document number {i}", lines[0], "", draw.choice(shared)])))
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, rows[3][1]), (904, rows[3][1]), (904, rows[3][1]), (None, rows[3][1])]
    return rows


def test_shared_lines_equal_brute_force(spark, lined):
    def key(line):
        return re.sub("[A-Z]", lambda letter: letter[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in lined:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and doc_id is not None:
                holders[key(line)].add(doc_id)
    expected = []
    for doc_id, text in lined:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(holders[key(line)]) < 3 or max(holders[key(line)]) == doc_id]
        expected.append((doc_id, "x", "\n".join(kept), len(lines), len(lines) - len(kept)))
    documents = spark.createDataFrame([(doc_id, text, "x", -1) for doc_id, text in lined],
                                      "doc_id long, text string, keys string, n_lines int")
    found = [tuple(row) for row in line_dedup.drop_repeated_lines(documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(row[4] for row in found) > 100


def test_filters_forget_nothing():
    values = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    held = line_dedup.BloomFilter(1 << 18)
    held.add(values[:10_000])
    assert held.holds(values[:10_000]).all()
    assert held.holds(values[10_000:]).mean() < 0.01


# -- repeated passages ----------------------------------------------------------------

def _runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - i + period >= max(24, 3 * period):
                found.setdefault((i, end - i + period), period)
            i = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _looping_words(draw):
    words = [str(draw.randrange(draw.choice([1, 2, 50]))) for _ in range(draw.choice([0, 1, 23, 24, 30, 150]))]
    for _ in range(2):
        start, period = draw.randrange(len(words) + 1), draw.randrange(1, 25)
        for i in range(start + period, min(len(words), start + draw.randrange(1, 120))):
            words[i] = words[i - period]
    return words


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(6)
    rows = [(i, " \n".join(_looping_words(draw)), i) for i in range(150)] + [(150, None, 0), (151, "a\tb ", 0), (151, "x " * 40, 0)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(found) == len(rows)
    n_runs = 0
    for (doc_id, text, _), row in zip(rows, sorted(found, key=lambda r: (r.doc_id, len(r.runs))), strict=True):
        words = (text or "").split()
        expected = _runs(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.doc_id == doc_id and [tuple(run) for run in row.runs] == sorted(expected, key=lambda run: (run[0], run[2]))
        assert row.text == " ".join(word for i, word in enumerate(words) if i not in dropped)
        n_runs += len(expected)
    assert n_runs > 20


def test_strongest_run_is_chosen_exactly(spark):
    """Two runs of 25 repetitions of one word, then one of 24 words with a longer period."""
    text = " ".join(["a"] * 25 + ["b"] * 25 + ["c", "d"] * 13)
    row = periodic_runs.summarise_runs(spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 25, 1, 25000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None) and row[1].runs_sha256 == row[1].collapsed_sha256


def test_common_prefixes_equal_comparison():
    draw = random.Random(7)
    for size in (2, 9, 60, 200):
        words = np.array([draw.randrange(2) for _ in range(size // 2)] * 2)
        pairs = [(a, b) for a in range(len(words)) for b in range(len(words)) if a != b]
        lengths = CommonPrefixes(words)(*np.array(pairs).T)
        for (a, b), length in zip(pairs, lengths.tolist(), strict=True):
            rest = len(words) - max(a, b)
            assert length == next((i for i in range(rest) if words[a + i] != words[b + i]), rest)


# -- tokens ----------------------------------------------------------------------------

TEXTS = [None, "", " ", "a", "  two  blanks ", "tail ", "\n\nlines\n and more", "日本𐍈é𐍈𐍈 x 日本", "<|endoftext|> <s> </s>", "a▁b", "x　y é ﬁ",
         "<0x41> 12 3456", "😀😀👨‍👩‍👧 ok", "don't 's it", "a\u0085b   c", "the same words", "the same words", "the same old words ▁"]


def _token_spans(ids, table):
    ends = np.cumsum([len(table[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def test_alignments_equal_brute_force(spark):
    align = token_alignment.aligner(os.environ["TOKENIZER_DIR"])
    expected, holders = [], Counter()
    for text in TEXTS:
        a = align.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = align.b.encode(text or "")
        whole = [b"".join(table[i] for i in ids) for ids, table in ((a, align.a_bytes), (b, align.b_bytes))]
        if not text or set(whole) != {(" " + text).encode()}:
            expected.append((0, 0, [], []))
            continue
        a, b = _token_spans(a, align.a_bytes), _token_spans(b, align.b_bytes)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [tuple([t[2] for t in side if first < t[1] <= last] for side in (a, b)) for first, last in zip([0, *cuts], cuts)]
        expected.append((len(a), len(b), groups, links))
        holders.update(set(links))
    highest = {a: max(n for (other, _), n in holders.items() if other == a) for a, _ in holders}
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    counted = token_alignment.alignment_counts(documents).orderBy("doc_id").collect()
    assert [tuple(row)[1:7] for row in counted] == [
        (n_a, n_b, len(groups), len(links), sum(holders[link] == highest[link[0]] for link in links), sum(holders[link] for link in links))
        for n_a, n_b, groups, links in expected]
    spans = defaultdict(list)
    for row in token_alignment.align_tokens(documents).orderBy("doc_id", "place").collect():
        spans[row.doc_id].append((row.a_ids, row.b_ids))
        assert row.end > row.start
    assert [spans[i] for i in range(len(TEXTS))] == [groups for _, _, groups, _ in expected]


def test_words_of_earlier_texts_are_not_tokenised_again(monkeypatch):
    tokenised, align_words = [], token_alignment.Aligner.align_words
    monkeypatch.setattr(token_alignment.Aligner, "align_words", lambda self, words: tokenised.extend(words) or align_words(self, words))
    monkeypatch.setattr(token_alignment, "PACKET_CHARACTERS", 5)
    monkeypatch.setattr(token_alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(TEXTS))), "text": TEXTS})
    pack = token_alignment._packets(os.environ["TOKENIZER_DIR"])
    packets = list(pack(iter([batch])))
    assert len(packets) > 5
    assert len(tokenised) == len(set(tokenised))
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 0)
    assert list(pack(iter([batch]))) == packets


# -- languages --------------------------------------------------------------------------

def test_hundreds_of_languages_are_all_learned(spark):
    """Invented languages of four syllables each, two texts to learn from and one to tell."""
    draw = random.Random(8)
    syllables = [a + b + c for a in "bdfgklmnprstvz" for b in "aeiou" for c in "lmnrst"]
    rows = []
    for language in range(420):
        own = draw.sample(syllables, 4)
        for copy in range(3):
            text = " ".join("".join(draw.choices(own, k=3)) for _ in range(60))
            rows.append((language * 3 + copy, text, f"language {language}"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = centroid_language.train(documents.filter("doc_id % 3 < 2"))
    told = centroid_language.identify(documents.filter("doc_id % 3 = 2"), model).select("lang", "lang_pred").collect()
    assert len(set(model.languages)) == 420
    assert sum(row.lang == row.lang_pred for row in told) > 400


# -- odd input --------------------------------------------------------------------------

@pytest.mark.parametrize("job", [line_dedup.drop_repeated_lines, periodic_runs.summarise_runs, token_alignment.alignment_counts])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_blanks_are_tokenised(blank):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + blank * 1_000_000 + "b"
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert bin_completion.token_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")).tolist() == [*expected, bin_completion.END_ID]


@pytest.mark.parametrize("element", ['div class="content-sidebar-wrap"', 'article class="post no-sidebar"', 'div id="post-with-comments"'])
def test_a_name_alone_removes_no_main_text(element):
    """An invented page with a menu and comments around and inside an element whose name speaks of them."""
    story = "This is the long story of the day, told in many plain words. " * 5
    page = (f'<body><div class="menu"><a href="/">Home</a></div><{element}><p>{story}</p><p>{story}</p><div class="comments"><p>Nice one'
            f'</p></div></{element.split()[0]}><div class="sidebar">Buy now</div>' + "<a " * 300_000)
    assert line_blocks.main_text(page) == "\n\n".join([story.strip()] * 2)

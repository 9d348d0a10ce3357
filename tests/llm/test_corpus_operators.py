"""Operators that relate documents or vectors to each other, against brute-force versions over invented rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import bin_completion, curve_search, gru, pareto_mix, recurrent_lm, shingle_join
from tarmac.llm.components import connected_components


@pytest.fixture(scope="module")
def texts():
    """Invented texts: families of near copies around the threshold, exact copies, short, empty and null ones."""
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = [draw.choice(vocabulary) for _ in range(120)]
        for _ in range(7):
            words = base.copy()
            for _ in range(draw.randrange(5)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append(" ".join(words))
    rows += [rows[0], rows[0].upper(), None, "", "  ", "two words", "Two  words", "two", "a b c d e", "a b c d e f"]
    return [(i * 3, t) for i, t in enumerate(rows)] + [(0, rows[0]), (None, rows[0])]


def _words(text):
    low = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def test_similar_groups_equal_brute_force(spark, texts):
    sets, component = {}, {}
    for doc_id, text in texts:
        if doc_id is not None:
            words = _words(text)
            sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
            component[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    rows = shingle_join.similar_groups(documents).collect()
    assert len(rows) == len(texts) and len(set(component.values())) < len(component) - 20
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), component[r.doc_id])
        else:
            assert r.component_id is None


def test_texts_that_share_few_shingles_are_dropped_by_the_starts_of_their_sets(spark):
    """Invented texts: 20 share a passage that is a tenth of each, two others are near copies."""
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, passage + " " + " ".join(f"t{i}x{j}" for j in range(360))) for i in range(20)]
    rows += [(100, " ".join(f"n{j}" for j in range(400))), (101, " ".join(f"n{j}" for j in range(380)))]
    found = shingle_join._shared_tokens(spark.createDataFrame(rows, "doc_id long, text string"), 10, 5, 80, starts=True)
    ids = {r.doc_id for r in found.collect()}
    assert {100, 101} <= ids and len(ids) < 12


def test_candidates_need_no_second_python_worker_in_a_task(spark):
    shared = spark.createDataFrame([(1, 3, bytearray(16), bytearray(8))], "doc_id long, n long, tokens binary, counts binary")
    found = shingle_join._candidates(shared.repartition(1))
    assert "InArrow" not in found._jdf.queryExecution().toString()
    assert [(r.doc_id, r.n, r.own) for r in found.collect()] == [(1, 3, 1)]


def test_similar_groups_of_texts_without_words(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string")
    assert sorted(tuple(r) for r in shingle_join.similar_groups(rows).collect()) == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]


def test_similar_groups_of_an_empty_table(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_nearest_neighbours_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.standard_normal((900, 12)).astype(np.float32)
    vectors[40:80] = vectors[40]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Invented vectors that take no part.
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] * 12), (2080, []), (None, [1.0] * 12)]
    found = curve_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), window=64).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    assert set(got) == set(range(0, 900, 20))
    for query, neighbours in got.items():
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        assert [n for n, _ in neighbours] == order
        assert [s for _, s in neighbours] == pytest.approx(scores[order].tolist(), rel=1e-12)


def test_fewer_candidates_than_asked_for(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r["rank"], r.vec_id) for r in curve_search.nearest_neighbours(rows).orderBy("rank").collect()] == [
        (0, 1, 1), (0, 2, 2)]
    assert curve_search.nearest_neighbours(rows.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(1)
    rows = [(i, "x " * draw.randrange(1, 90), draw.choice(["a", "b", "c", None])) for i in range(4000)]
    rows += [(5000, None, "empty"), (5001, "x " * 50, "tiny"), (5001, "x " * 50, "tiny")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = pareto_mix.mix(documents).collect()
    assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 3
    assert sorted(map(str, mixed)) == sorted(map(str, pareto_mix.mix(documents.repartition(3)).collect()))
    assert sorted(map(str, mixed)) == sorted(map(str, pareto_mix.mix(documents, few_sources=0).collect()))
    taken, targets = Counter(), {}
    for r in mixed:
        taken[r.source] += r.copies * r["size"]
        targets[r.source] = r.target
        assert r.target <= 3 * r.source_size + 1e-6
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in mixed))
    assert targets["tiny"] == 300 and targets["empty"] == 0 and taken["tiny"] == 300
    assert targets["a"] == pytest.approx(2.5 * targets["b"])  # places 1 and 2: weights 5 and 2
    assert all(abs(taken[s] - t) <= 45 for s, t in targets.items())
    assert pareto_mix.mix(documents.limit(0)).count() == 0


def test_mix_includes_documents_by_their_chances(spark):
    draw = random.Random(2)
    rows = [(i, "x " * size, source, 1, 2, 3) for i, (size, source) in enumerate(
        (draw.choice([20, 300, 2000]), draw.choice("aab")) for _ in range(6000))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, of int, chance int, row int")
    mixed = pareto_mix.mix(documents).drop("text").collect()
    assert {(r["of"], r.chance, r.row) for r in mixed} == {(1, 2, 3)}
    favour = lambda size: size / (size + pareto_mix.HALF_FAVOURED)
    for source in "ab":
        own = [r for r in mixed if r.source == source]
        words = sum(r["size"] for r in own)
        mean = sum(r["size"] * favour(r["size"]) for r in own) / words
        certain, chance = divmod(own[0].target / words, 1)
        for size in (20, 300, 2000):
            extra = np.mean([r.copies - certain for r in own if r["size"] == size])
            assert extra == pytest.approx(chance + min(chance, 1 - chance) * (favour(size) - mean), abs=0.08)


def _fewest(pieces, capacity):
    """Fewest sequences for the pieces, by trying every place for each."""
    best = len(pieces)

    def place(left, loads):
        nonlocal best
        if len(loads) < best and not left:
            best = len(loads)
        for i in range(len(loads) if left else 0):
            if loads[i] + left[0] <= capacity:
                place(left[1:], [*loads[:i], loads[i] + left[0], *loads[i + 1:]])
        if left and len(loads) + 1 < best:
            place(left[1:], [*loads, left[0]])

    place(pieces, [])
    return best


def test_packing_needs_as_few_sequences_as_brute_force():
    draw = random.Random(3)
    cases = [[27, 24, 22, 17, 12, 10, 4, 3, 1], []] + [[draw.randint(1, 40) for _ in range(draw.randint(1, 8))] for _ in range(150)]
    for pieces in cases:
        plan = bin_completion.plan_fillings(np.bincount(pieces, minlength=41).astype(np.int64), 40)
        assert sorted(p for filling, times in plan for _ in range(times) for p in filling) == sorted(pieces)
        assert all(sum(filling) <= 40 for filling, _ in plan)
        assert sum(times for _, times in plan) == _fewest(pieces, 40)


def test_packing_is_an_exact_round_trip(spark, texts):
    import os

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = texts[:30] + [(9000, None), (9001, "long text 'll " * 900), (9002, "<|endoftext|> é \n\n  x")]
    pieces = bin_completion.pack(spark.createDataFrame(rows, "doc_id long, text string"), ranks, capacity=256).collect()
    ids = {doc_id: bin_completion.token_ids(text, ranks) for doc_id, text in rows}
    from zlib import crc32

    used = {}
    for p in pieces:
        assert p.ids_crc32 == crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert Counter({d: sum(p.length for p in pieces if p.doc_id == d) for d in ids}) == Counter({d: len(v) for d, v in ids.items()})
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    # No packing needs fewer sequences than all tokens fill, or than there are pieces over half a sequence.
    assert len(used) <= max(-(-sum(map(len, ids.values())) // 256), sum(p.length > 128 for p in pieces)) + 1


def test_token_ids_equal_the_tokenizers_library():
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["", " ", "I'll  go\n\n now!!", "été 12345 <|endoftext|>", "a <|endoftext|><|endoftext|>b <|endoftext", "日本語🙂‍\t x", "a" * 500, "   b"]:
        assert bin_completion.token_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")).tolist() == [
            *whole.encode(text, add_special_tokens=False).ids, 0]


def test_likelihood_base_score_and_gain(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, ""), (None, "unseenword THE")], "doc_id long, text string"))
    learned = documents.filter("doc_id % 4 <> 1")
    rows = recurrent_lm.score_documents(documents, learned).collect()
    counts = Counter()
    for r in learned.collect():
        counts.update([*_words(r.text), 0])
    total, distinct = sum(counts.values()), len(counts)
    base = {r.doc_id: sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*_words(r.text), 0])
            for r in documents.collect()}
    assert len(rows) == len(base)
    assert all(r.base_score == pytest.approx(base[r.doc_id], rel=1e-9) and r.train_tokens == total for r in rows)
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id % 4 == 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_likelihood_of_texts_without_words_and_of_an_empty_table(spark):
    rows = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in recurrent_lm.score_documents(rows, rows).collect()} == {(1, 1, 2)}
    assert recurrent_lm.score_documents(rows.limit(0), rows.limit(0)).count() == 0


def test_likelihood_learns_from_every_text(spark, texts, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "REPLICA_WORDS", 500)
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    words = recurrent_lm.vocabulary(recurrent_lm.count_words(documents), len(texts))
    dealt = recurrent_lm.deal_texts(documents, words).collect()
    assert sorted(len(r.tokens) // 4 for r in dealt) == sorted(len(_words(text)) + 1 for _, text in texts)
    assert {r.round for r in dealt} == {0, 1, 2} and len({r.replica for r in dealt}) == round(words.total / 1500)


def test_network_learns_from_the_end_of_a_long_text():
    # Invented tokens: 8 and 9 take turns in the last fifth of the one long text and occur nowhere else.
    draw = np.random.default_rng(5)
    short = [np.append(draw.integers(10, 60, 40), 0).astype(np.int32) for _ in range(200)]
    turns = np.tile([8, 9], 2000)
    long = np.concatenate([draw.integers(10, 60, 16_000), turns, [0]]).astype(np.int32)
    weights = gru.initial(np.bincount(np.concatenate([*short, long])).astype(float), np.zeros(gru.ENDINGS))
    learned, _ = gru.train(weights, [*short, long], 0, 100_000, 0.012)
    probe = [turns[:200].astype(np.int32)]
    assert gru.score_texts(learned, probe, 0)[0] > gru.score_texts(weights, probe, 0)[0] + 200
    lead, laid = gru.in_stretches([long, *short], 0)
    assert (np.bincount(laid.ravel()) >= np.bincount(np.concatenate([long, *short]))).all() and laid.size < len(long) + 200 * 41 + gru.LANES
    assert (lead[:, 0] == 0).all()


def test_words_are_found_among_keys_that_start_alike(spark):
    # Invented keys: four share their first 32 bits, and some words that are asked for lie between them or behind them all.
    keys = np.array([5, 7 << 32, (7 << 32) + 64, (7 << 32) + 96, (7 << 32) + 128, 9 << 58], dtype=np.uint64)
    counts = spark.createDataFrame([(int(k), i + 1) for i, k in enumerate(keys.view(np.int64))], "key long, count long")
    asked = np.concatenate([keys, keys + np.uint64(32), np.array([0, 2**64 - 1], dtype=np.uint64)])
    held, found, _ = recurrent_lm.vocabulary(counts, 3).look_up(asked)
    known = dict(zip(keys.tolist(), range(1, 7), strict=True))
    assert found.tolist() == [known.get(k, 0) for k in asked.tolist()] and held.tolist() == [k in known for k in asked.tolist()]


def test_texts_are_scored_side_by_side(spark, texts, monkeypatch):
    """The network runs once over texts whose words are looked up in several parts, and their scores stay in place."""
    documents = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    whole = {r.doc_id: r for r in recurrent_lm.score_documents(documents, documents).collect()}
    monkeypatch.setattr(recurrent_lm, "SLICE_BYTES", 2000)
    parts = {r.doc_id: r for r in recurrent_lm.score_documents(documents, documents).collect()}
    assert set(parts) == set(whole) == {doc_id for doc_id, _ in texts}
    for doc_id, r in parts.items():
        assert (r.n_tokens, r.n_known) == (whole[doc_id].n_tokens, whole[doc_id].n_known)
        assert (r.base_score, r.score) == pytest.approx((whole[doc_id].base_score, whole[doc_id].score), rel=1e-5)

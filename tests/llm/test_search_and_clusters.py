"""Ranked search, centroid clusters and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import centroid_clusters, chat_format, language_id, lexical_search, repeated_passages

SCHEMA = "extra string, doc_id long, text string, score long"


def table(spark, rows):
    return spark.createDataFrame([("x", doc_id, text, 1) for doc_id, text in rows], SCHEMA)


def invented_words(seed: int, count: int, kinds: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}" for _ in range(count))


# ---- repeated passages ----------------------------------------------------

def plain_cut(rows, least):
    """Every window looked up in a dictionary of all windows."""
    first, split = {}, [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    for (doc_id, _), words in zip(rows, split):
        if doc_id is not None:
            for p in range(len(words) - least + 1):
                key = tuple(words[p:p + least])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), words in zip(rows, split):
        gone = {q for p in range(len(words) - least + 1) for q in range(p, p + least)
                if doc_id is not None and first[tuple(words[p:p + least])] < doc_id}
        out.append((doc_id, len(words), len(gone), " ".join(w for q, w in enumerate(words) if q not in gone)))
    return Counter(out)


def passage_rows():
    passage, other = invented_words(1, 60), invented_words(2, 23)
    rows = [(i, f"{invented_words(100 + i, i % 9)} {passage[: 40 + 9 * i]}\n{other}\t{invented_words(200 + i, 12)}")
            for i in range(20)]
    rows += [(20, None), (21, ""), (22, " \n "), (23, "a " * 300), (24, "a " * 90), (None, passage),
             (3, other + " " + passage), (25, passage), (25, passage), (26, "É é " * 30), (27, "É é " * 25)]
    return rows


@pytest.mark.parametrize("least", [1, 2, 7, 20])
def test_repeated_passages_are_cut_as_by_a_plain_search(spark, least):
    rows = passage_rows()
    got = repeated_passages.without_repeats(table(spark, rows), least)
    assert Counter(tuple(r) for r in got.collect()) == plain_cut(rows, least)


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.without_repeats(table(spark, [])).collect() == []


def test_longest_repeats_double_until_none_is_left(spark):
    shared = invented_words(5, 47, 1000)
    rows = [(1, shared + " end"), (2, "start " + shared), (3, invented_words(6, 60, 1000)), (4, shared[:shared.index(" ", 60)])]
    got = {r["doc_id"]: r["length"] for r in repeated_passages.longest_repeats(table(spark, rows), 5).collect()}
    assert got == {1: 40, 2: 40, 4: 10}


# ---- centroid clusters ----------------------------------------------------

def plain_clusters(rows, count, rounds, seed):
    ids, points = [i for i, _ in rows], np.array([v for _, v in rows], dtype=object)
    name = lambda i: hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    order = sorted(range(len(ids)), key=lambda j: (name(ids[j]), rows[j][1]))
    centers = [list(points[j]) for j in order[:count]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centers))
    for _ in range(rounds):
        own = [nearest(p)[1] for p in points]
        for k in range(len(centers)):
            held = [p for p, o in zip(points, own) if o == k]
            if held:
                centers[k] = [sum(column) // len(held) for column in zip(*held)]
    found = [nearest(p) for p in points]
    total = sum(d for d, _ in found)
    return Counter((i, k, d, sum(e for e, o in found if o == k), total, tuple(centers[k])) for i, (d, k) in zip(ids, found))


@pytest.mark.parametrize("spread", [3, 300, 2 ** 26])
def test_clusters_equal_a_plain_search(spark, spread):
    draw = random.Random(spread)
    middles = [[draw.randrange(-spread, spread) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + draw.randrange(-spread // 3, spread // 3 + 1) for x in draw.choice(middles)]) for i in range(300)]
    rows += [(7, rows[7][1])] * 3 + [(None, rows[8][1]), (400, rows[9][1]), (401, rows[9][1])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    got = centroid_clusters.cluster_vectors(frame, 12, 5)
    assert Counter((*r[:5], tuple(r[5])) for r in got.collect()) == plain_clusters(rows, 12, 5, 2)


def test_loosening_covers_every_move_within_the_sphere():
    draw = np.random.default_rng(3)
    for _ in range(200):
        old = draw.normal(0, 10, (4, 3))
        new = old + draw.normal(0, draw.choice([0.1, 3, 20]), (4, 3)) * (draw.random((4, 1)) < 0.8)
        radius = draw.uniform(0, 12, 4)
        allowed = centroid_clusters.loosening(old, new, radius)
        for k in range(4):
            points = draw.normal(0, 1, (300, 3))
            points = old[k] + points / np.linalg.norm(points, axis=1, keepdims=True) * radius[k] * draw.random((300, 1))
            nearer = np.linalg.norm(points[:, None] - old, axis=2) - np.linalg.norm(points[:, None] - new, axis=2)
            assert np.delete(nearer, k, axis=1).max() <= allowed[k] + 1e-9
            assert allowed[k] <= np.linalg.norm(np.delete(new - old, k, axis=0), axis=1).max() + 1e-9


def test_integer_vectors_leave_out_unusable_ones(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [1e30, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in centroid_clusters.integer_vectors(frame, 2).collect()] == [(1, [128, -1])]
    empty = centroid_clusters.integer_vectors(frame.where("vec_id > 9"), 2)
    assert centroid_clusters.cluster_vectors(empty).collect() == []


# ---- ranked search --------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(rows, items, top):
    docs = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in rows]
    count = sum(1 for _, terms in docs if terms)
    length = sum(sum(terms.values()) for _, terms in docs)
    holders = Counter(term for _, terms in docs for term in terms)
    found = Counter()
    for item_id, text in set(items):
        scores = []
        for doc_id, terms in docs:
            if not terms:
                continue
            evened = 75 + 25 * sum(terms.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * terms[t] // (1000 * terms[t] + 12 * evened))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in terms)
            if score > 0:
                scores.append((-score, doc_id))
        found.update((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1))
    return found


def test_search_equals_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 3)
    draw = random.Random(9)
    rows = [(i, invented_words(i, draw.choice([0, 1, 5, 40, 900]), 150)) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "--- !!"), (203, "W1,w1;É w2"), (204, "w1 w1 É W2"), (5, "w1 w2"), (205, "w3 " * 5000)]
    items = [(1, "w1 W2 w2, w3"), (2, None), (3, ""), (4, "É"), (4, "É"), (5, "nowhere"), (6, invented_words(7, 60, 150)), (7, "w149")]
    benchmark = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, doc_id string")
    got = lexical_search.search_documents(table(spark, rows), benchmark, 6)
    assert Counter(tuple(r) for r in got.collect()) == plain_search(rows, items, 6)


def test_search_of_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(table(spark, []), benchmark).collect() == []
    assert lexical_search.search_documents(table(spark, [(1, "a")]), benchmark.where("item_id > 1")).collect() == []


# ---- many languages -------------------------------------------------------

def test_every_language_is_learned(spark):
    """Six hundred invented languages, each with words of its own."""
    texts = [(i, " ".join(f"{chr(0x4E00 + i % 600)}{w}" for w in "abcd"), f"l{i % 600:03}", None) for i in range(3000)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    seen = []

    def learn(texts, languages):
        seen.extend(languages)
        return None

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_id, "train", learn)
        language_id.identify_languages(frame, 1200)
    assert len(set(seen)) == 600 and max(Counter(seen).values()) == 2


# ---- long chats -----------------------------------------------------------

def test_a_message_of_many_deltas_folds(spark):
    """A made-up answer streamed in 50,000 pieces, begun anew halfway."""
    pieces = 50_000
    seq = F.col("id").cast("long")
    kind = F.when(seq == 0, "message").when(seq == pieces // 2, "regenerate").otherwise("delta")
    events = spark.range(pieces).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), seq.alias("seq"), kind.alias("kind"),
                                        F.lit("assistant").alias("role"), F.concat(F.lit("w"), "id", F.lit(" ")).alias("text"))
    (message,) = chat_format.fold_events(events).first()["messages"]
    assert message["text"] == "".join(f"w{i} " for i in range(pieces // 2, pieces))

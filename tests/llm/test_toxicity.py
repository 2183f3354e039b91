"""The insults below are invented words, made up for these tests."""

import random
import zlib

import pyarrow as pa
from texts import made_up

from fleetpulse.llm.toxicity import FuzzyTrie, Lexicon, characters, civil_documents, held_out, score_toxicity
from fleetpulse.llm.words import text_slices

import numpy as np

INSULTS = ["blorgface", "snurfwit", "zonkhead", "grübelnase"]
SCHEMA = "doc_id long, text string, score string, predicted string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    rng = random.Random(3)
    terms = ["abab", "abba", "baab", "aabba", "éab"]
    trie = FuzzyTrie(Lexicon(terms, np.ones(5), np.ones(5, bool)))
    words = ["".join(rng.choices("abcé", k=rng.randrange(1, 8))) for _ in range(3000)]
    part = characters(next(text_slices(pa.array(words))))
    term, edits = trie.match(trie.classes[part.data], part.offsets[:-1], part.offsets[1:])
    for word, k, e in zip(words, term, edits, strict=True):
        best = min(distance(word, x) for x in terms)
        assert (k >= 0) == (best <= 1)
        assert k < 0 or e == best == distance(word, terms[k])


def tables(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words = made_up(rng, rng.randrange(20, 80), 4000).split()
        if i % 5 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), "clash", "clash"))
        labels.append((i, int(i % 5 == 0)))
    return rows, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_and_odd_ones(spark):
    rows, labels = tables(spark)
    odd = {
        1000: None,
        1001: "",
        1002: "you are a snurfwwit and a zonkhed, really",
        1003: 'the report says that someone wrote "snurfwit" on a wall',
        1004: "SNURFWIT! zonkhead.\nGRÜBELNASE",
        1005: "word " * 50_000,
    }
    docs = spark.createDataFrame([*rows, *((i, x, "", "") for i, x in odd.items()), rows[0], (None, "fine", "", "")], SCHEMA)
    got = {x.row.doc_id: x for x in score_toxicity(docs, labels).collect()}
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.3) for x in got.values())
    for i in range(600):
        if zlib.crc32(str(i).encode()) % 4 == 2:
            assert got[i].predicted == (i % 5 == 0)
    assert [got[i].predicted for i in (1000, 1001, 1002, 1003, 1004, 1005, None)] == [0, 0, 1, 0, 1, 0, 0]
    left = civil_documents(docs, labels)
    assert left.columns == docs.columns
    assert {x.doc_id for x in left.collect()} == {i for i, x in got.items() if not x.predicted}
    marked = docs.select("doc_id", held_out().alias("h")).distinct().collect()
    assert all(x.h == (x.doc_id is not None and zlib.crc32(str(x.doc_id).encode()) % 4 == 2) for x in marked)


def test_terms_are_learned_from_texts_that_grow_in_lower_case(spark):
    # The capital I with a dot becomes two characters.
    rows, labels = tables(spark)
    docs = spark.createDataFrame([(i, f"İyi {x}", "", "") for i, x, *_ in rows], SCHEMA)
    got = {x.row.doc_id: x.predicted for x in score_toxicity(docs, labels).collect()}
    assert all(got[i] == (i % 5 == 0) for i in range(600))


def test_without_documents_or_labels(spark):
    rows, labels = tables(spark)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert score_toxicity(docs.limit(0), labels).collect() == []
    assert {x.predicted for x in score_toxicity(docs, labels.limit(0)).collect()} == {0}

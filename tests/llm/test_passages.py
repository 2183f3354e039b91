import random

import numpy as np
import pytest
from texts import WORD, made_up

from fleetpulse.llm import passages
from fleetpulse.llm.passages import without_repeats

SCHEMA = "doc_id long, text string, spans string, _id int"


def brute_force(rows, window):
    first, out = {}, []
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text, *_ in rows]
    for doc_id, words in split:
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, words in split:
        gone = [False] * len(words)
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if first[tuple(words[i : i + window])] < doc_id:
                gone[i : i + window] = [True] * window
        out.append((str(doc_id), len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return sorted(out)


def sample(seed):
    rng = random.Random(seed)
    shared = [made_up(rng, n) for n in (12, 13, 14, 30, 80)]
    texts = []
    for _ in range(120):
        pieces = [made_up(rng, rng.randrange(0, 40)) for _ in range(3)]
        pieces[1:1] = rng.sample(shared, rng.randrange(0, 3))
        texts.append(rng.choice([" ", "\n", " \t "]).join(pieces))
    texts += [texts[0]] * 30 + ["no " * 3000, "no " * 13, "Größe ß " * 20, None, "", " \n", "one"]
    rng.shuffle(texts)
    rows = [(5 * i, x, "clash", i) for i, x in enumerate(texts)]
    return [*rows, rows[3], (rows[3][0], rows[9][1], "clash", 0), (None, shared[4], "clash", 0), (None, shared[4], "clash", 0)]


@pytest.mark.parametrize("window, together", [(13, 1 << 21), (13, 50), (5, 1 << 21)])
def test_removed_words_match_comparing_all_windows(spark, monkeypatch, window, together):
    monkeypatch.setattr(passages, "TOGETHER", together)
    rows = sample(window)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = without_repeats(docs, window=window)
    assert got.select("row.*").columns == docs.columns
    found = sorted((str(x.row.doc_id), x.n_words, x.n_removed, x.kept) for x in got.collect())
    assert found == brute_force(rows, window)
    assert sum(x[2] for x in found) > 1000


def test_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(passages, "LEAST_CELLS", 64)
    monkeypatch.setattr(passages, "MOST_CELLS", 64)
    rows = sample(2)
    found = without_repeats(spark.createDataFrame(rows, SCHEMA), keep=["doc_id"]).collect()
    assert sorted((str(x.row.doc_id), x.n_words, x.n_removed, x.kept) for x in found) == brute_force(rows, 13)


def test_sketch_lets_few_single_windows_pass(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, made_up(rng, 400, 10**6), "", 0) for i in range(200)], SCHEMA)
    sketch = passages.RepeatSketch(docs, "text", 13)
    assert sketch.may_repeat(np.arange(1, 10**5, dtype=np.uint64)).mean() < 0.01


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []

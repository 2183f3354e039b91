import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import made_up

from fleetpulse.config import shared_dir
from fleetpulse.llm.kneser_ney import KINDS, ORDER, discounts, judge_fluency, log_probabilities, ngrams

SCHEMA = "doc_id long, text string, lang string, kept string"


def test_probabilities_sum_to_one_and_follow_counts():
    rng = np.random.default_rng(1)
    counts = np.zeros(KINDS**ORDER)
    seen = rng.integers(0, len(counts), 5000)
    np.add.at(counts, seen, rng.integers(1, 9, 5000))
    p = np.exp(log_probabilities(counts)).reshape(-1, KINDS)
    assert p.min() > 0
    assert p.sum(axis=1) == pytest.approx(1)
    assert (p[counts.reshape(-1, KINDS) > 0] > 0.05).mean() > 0.9


def test_verdicts(spark):
    rng = random.Random(2)
    good = [made_up(rng, 60) for _ in range(80)]
    noise = ["".join(rng.choices("qxz%#{}|~K9", k=300)) for _ in range(20)]
    rows = [(i, x, ["en", "de", None][i % 3], "clash") for i, x in enumerate([*good, *noise])]
    rows += [(200, None, "en", ""), (201, "", "de", ""), (202, made_up(rng, 30_000), "xx", ""), rows[0], (None, good[1], "en", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 100, 2)], "doc_id long, quality int")
    got = judge_fluency(docs, labels).collect()
    assert len(got) == len(rows)
    kept = {x.row.doc_id: x.kept for x in got}
    assert [kept[i] for i in range(100)] == [True] * 80 + [False] * 20
    assert (kept[200], kept[201], kept[202], kept[None]) == (False, False, True, True)
    assert judge_fluency(docs, labels.limit(0)).where("kept").count() == len(rows) - 2
    assert judge_fluency(docs.limit(0), labels).collect() == []


def spelling_scores(texts: list[str]) -> dict[str, float]:
    """Log probability of each word's spelling, by the character n-grams of all words."""
    grams = {w: ngrams(np.frombuffer(f"{w} ".encode(), np.uint8), np.array([0, len(w.encode()) + 1])) for x in texts for w in x.split()}
    counts = np.zeros(KINDS**ORDER)
    for x in texts:
        for w in x.split():
            np.add.at(counts, grams[w], 1)
    scores = log_probabilities(counts)
    grams[">"] = ngrams(np.array([32], np.uint8), np.array([0, 1]))
    return {w: scores[g].sum() for w, g in grams.items()}


class PlainModel:
    """Interpolated Kneser-Ney over word triples, one n-gram at a time."""

    def __init__(self, texts: list[str], spelling: dict[str, float]) -> None:
        triples = Counter(t for x in texts for w in [["<", "<", *x.split(), ">"]] for t in zip(w, w[1:], w[2:]))
        pairs = Counter(t[1:] for t in triples)
        self.counts = {3: triples, 2: pairs, 1: Counter(t[1:] for t in pairs)}
        self.spelling = spelling
        self.discounts = {k: discounts(np.array([sum(n == i for n in c.values()) for i in range(1, 5)], float)) for k, c in self.counts.items()}
        self.after = {k: defaultdict(list) for k in self.counts}
        for k, c in self.counts.items():
            for gram, n in c.items():
                self.after[k][gram[:-1]].append(n)

    def probability(self, gram: tuple) -> float:
        k = len(gram)
        lower = self.probability(gram[1:]) if k > 1 else math.exp(self.spelling[gram[0]])
        found = self.after[k][gram[:-1]]
        if not found:
            return lower
        n, d = self.counts[k][gram], self.discounts[k]
        return (n - d[min(n, 3)] + sum(d[min(x, 3)] for x in found) * lower) / sum(found)


def test_perplexity_by_all_trusted_documents(spark):
    rng = random.Random(5)
    texts = [made_up(rng, rng.randrange(1, 40), 25) for _ in range(120)]
    docs = spark.createDataFrame([(i, x, "en", "") for i, x in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(90)], "doc_id long, quality int")
    half = {x.doc_id: x.half for x in docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")).collect()}
    spelling = spelling_scores(texts[:90])
    models = [PlainModel([x for i, x in enumerate(texts[:90]) if half[i] == h], spelling) for h in (0, 1)]
    for x in judge_fluency(docs, labels).collect():
        words = ["<", "<", *texts[x.row.doc_id].split(), ">"]
        scores = [sum(math.log(m.probability(t)) for t in zip(words, words[1:], words[2:])) for m in models]
        score = scores[1 - half[x.row.doc_id]] if x.row.doc_id < 90 else sum(scores) / 2
        assert math.log(x.perplexity) == pytest.approx(-score / (len(texts[x.row.doc_id]) + 1), rel=1e-4)


def test_text_in_a_strange_script_is_not_kept(spark):
    # Made-up text: French words, and letters drawn at random from scripts that the trusted text doesn't have.
    rng = random.Random(6)
    words = "été forêt où déjà élève près très fenêtre le la une maison garçon être".split()
    rows = [(i, " ".join(rng.choices(words, k=60)), "fr", "") for i in range(60)]
    rows += [(100 + i, " ".join("".join(rng.choices(letters, k=5)) for _ in range(60)), "fr", "") for i, letters in enumerate(["абвгдежзиклмн", "ابتثجحخدذر", "的一是不了人我在有他"])]
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    kept = {x.row.doc_id: x.kept for x in judge_fluency(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert [kept[i] for i, *_ in rows] == [True] * 60 + [False] * 3


def test_only_the_perplexities_stay_on_disk(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, made_up(rng, 20), "en", "") for i in range(20)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int")
    folder = Path(shared_dir(spark).removeprefix("file:")) / "fleetpulse"
    before = set(folder.glob("*"))
    found = judge_fluency(docs, labels)
    assert [x.name.rpartition("-")[0] for x in set(folder.glob("*")) - before] == ["perplexities"]
    assert found.count() == 20

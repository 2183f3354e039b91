"""Perplexity under an interpolated modified Kneser-Ney model of all trusted text.

The model predicts each word from the two before it.  Counts of word triples,
pairs and single words are tables dealt by n-gram, and joins bring together an
n-gram's count, its context's and the next shorter n-gram's probability.  A word
that the model hasn't seen is as likely as its spelling, for which a small table
of character triples is counted.

The trusted documents fall into two halves with a model each.  A trusted
document is measured by the model that hasn't seen it, any other by both, so
that the thresholds also suit text that wasn't learned.

A document's log probability is a sum over its n-grams: seen n-grams have a value
each, and those not seen have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import ship_package, stage, temporary_tables
from fleetpulse.llm.tasks import Bitmap, KeyIndex, joined, spread, summed, with_results
from fleetpulse.llm.words import TextSlice, lists, text_slices

# Character n-grams of a word's spelling.
ORDER = 3
KINDS = 64
# A language's threshold: this quantile of its trusted documents' perplexities, times the slack.
QUANTILE = 0.99
SLACK = 1.25
# N-grams of at least this share of the trusted words are sent to every task.
FREQUENT = 2e-6

SPACE, LINE, STOP, SIGN, DIGIT, BEYOND = range(26, 32)
KIND = np.full(256, SIGN, np.uint8)
KIND[:33] = SPACE
KIND[10] = LINE
KIND[list(b".,;:?!'\"-()")] = STOP
KIND[48:58] = DIGIT
KIND[65:91] = KIND[97:123] = np.arange(26)
# Beyond ASCII the first byte of a character tells its script; the others have 16 kinds.
KIND[128:192] = BEYOND + np.arange(64) // 4
SCRIPTS = [0xC4, 0xCA, 0xCE, 0xD0, 0xD4, 0xD8, 0xDC, 0xE0, 0xE1, 0xE2, 0xE3, 0xE4, 0xEA, 0xEE, 0xF0]
KIND[192:] = BEYOND + 16 + np.searchsorted(SCRIPTS, np.arange(192, 256), side="right")

# Runs of one of these are words: letters and digits, other signs, line ends.
PARTS = np.full(256, 2, np.uint8)
PARTS[:33] = 0
PARTS[10] = 3
PARTS[[*b"0123456789_", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
START, END = np.uint64(0x9D5C3F1B7A2E4869), np.uint64(0x3B8E61D2C4F7A05D)
WORDS = ["a", "b", "c"]
TURN = 21


def ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte as a number; every text begins after line ends."""
    kinds = KIND[data].astype(np.int64)
    since = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = kinds.copy()
    for back in range(1, ORDER):
        before = np.full(len(data), LINE)
        before[back:] = kinds[:-back]
        before[since < back] = LINE
        out += before * KINDS**back
    return out


def words_in(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each word; kana and Chinese characters are words of their own."""
    kinds = PARTS[part.data]
    new = np.zeros(len(kinds) + 3, bool)
    new[part.offsets] = True
    new[1 : len(kinds)] |= kinds[1:] != kinds[:-1]
    alone = np.flatnonzero((part.data >= 0xE3) & (part.data <= 0xE9))
    new[alone] = new[alone + 3] = True
    edges = np.flatnonzero(new[: len(kinds) + 1])
    inside = kinds[edges[:-1]] != 0
    starts = edges[:-1][inside]
    return starts, edges[1:][inside], part.texts_of(starts)


def spelled(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of all words, each with a space at its end, and where the words begin."""
    sizes = ends - starts + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    letters = spread(np.append(part.data, np.uint8(32)), starts, sizes)
    letters[bounds[1:] - 1] = 32
    return ngrams(letters, bounds), bounds


def count_ngrams(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    out = np.zeros(KINDS**ORDER)
    for batch in batches:
        for part in text_slices(batch.column(0)):
            starts, ends, _ = words_in(part)
            out += np.bincount(spelled(part, starts, ends)[0], minlength=len(out))
    return out


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and of 3 or more; ``n`` tells how many n-grams have 1 to 4."""
    if not n.all():
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.concatenate([[0], np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.05, [0.95, 1.9, 2.9])])


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Natural log probability of the last character of every n-gram, given those before it."""
    orders = [counts]
    while len(orders[0]) > KINDS:
        # A shorter n-gram counts once for every character that it follows.
        orders.insert(0, (orders[0].reshape(KINDS, -1) > 0).sum(axis=0).astype(float))
    lower = np.full(KINDS, 1 / KINDS)
    for found in orders:
        by_context = found.reshape(-1, KINDS)
        taken = discounts(np.array([(found == k).sum() for k in range(1, 5)], float))[np.minimum(by_context, 3).astype(np.int64)]
        total = by_context.sum(axis=1, keepdims=True)
        left = np.where(total > 0, taken.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
        # The next lower order has one table for all contexts that differ in their first character only.
        shorter = np.broadcast_to(lower.reshape(-1, KINDS), (max(1, len(by_context) // max(1, len(lower) // KINDS)), len(lower) // KINDS, KINDS))
        lower = ((by_context - taken) / np.maximum(total, 1) + left * shorter.reshape(-1, KINDS)).ravel()
    return np.log(lower)


def sequences(part: TextSlice, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, each text between two starts and an end: hash, text, log probability of the spelling, bytes."""
    starts, ends, text = words_in(part)
    grams, bounds = spelled(part, starts, ends)
    total = np.concatenate([[0], np.cumsum(spelling[grams], dtype=float)])
    n = np.bincount(text, minlength=len(part)) + 3
    at = np.arange(len(text)) + 3 * text + 2
    keys, scores, sizes = np.full(n.sum(), END), np.zeros(n.sum()), np.zeros(n.sum(), np.int64)
    begin = np.cumsum(n) - n
    keys[begin] = keys[begin + 1] = START
    # An end is spelled as a word without letters.
    scores[np.cumsum(n) - 1] = spelling[ngrams(np.array([32], np.uint8), np.array([0, 1]))]
    keys[at], scores[at], sizes[at] = part.hashes(starts, ends), total[bounds[1:]] - total[bounds[:-1]], np.diff(bounds)
    return keys, np.repeat(np.arange(len(part)), n), scores, sizes


def count_triples(spelling: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function from texts and their half to all word triples, with the spelling of the last word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = np.asarray(batch.column(1))
            for part in text_slices(batch.column(0)):
                keys, text, scores, _ = sequences(part, spelling)
                whole = np.flatnonzero(text[2:] == text[:-2])
                words = [keys[whole + k].view(np.int64) for k in range(3)]
                columns = [*words, half[part.first + text[whole]], scores[whole + 2].astype(np.float32)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=[*WORDS, "half", "spelling"])

    return run


def turned(x: np.ndarray, by: int) -> np.ndarray:
    return x << np.uint64(by) | x >> np.uint64(64 - by)


def key_of(words: list[str]) -> Column:
    """The key of an n-gram from its words' hashes, as ``document_values`` makes it."""
    out = F.col(words[-1])
    for back, word in enumerate(reversed(words[:-1]), 1):
        out = out.bitwiseXOR(F.shiftleft(word, TURN * back).bitwiseOR(F.shiftrightunsigned(word, 64 - TURN * back)))
    return out


def discounted(found: DataFrame) -> list[Column]:
    """For both halves, what is taken off each n-gram's count."""
    n = found.agg(*[F.count_if(F.col(f"n{half}") == k) for half in (0, 1) for k in range(1, 5)]).first()
    out = []
    for half in (0, 1):
        d, c = discounts(np.array(n[4 * half : 4 * half + 4], float)).tolist(), F.col(f"n{half}")
        out.append(F.when(c == 0, 0.0).when(c == 1, d[1]).when(c == 2, d[2]).otherwise(d[3]))
    return out


def one_order(found: DataFrame, lower: DataFrame | None, words: list[str]) -> tuple[DataFrame, DataFrame, DataFrame | None, list[float]]:
    """Log probabilities of one order's n-grams, what they and what their contexts add to a document's, and the free share.

    ``lower`` has the log probabilities of the next shorter n-grams; single
    words have their spelling instead.  The free share, as a logarithm for each
    half, is what single words leave to spellings.
    """
    taken = discounted(found)
    sums = [x for half in (0, 1) for x in (F.sum(f"n{half}").alias(f"t{half}"), F.sum(taken[half]).alias(f"d{half}"))]
    free = [0.0, 0.0]
    if lower is None:
        total = found.agg(*sums).first()
        free = [float(np.log(total[f"d{half}"] / total[f"t{half}"])) if total[f"t{half}"] else 0.0 for half in (0, 1)]
        rows = found.select("*", *[F.lit(total[f"t{half}"]).alias(f"t{half}") for half in (0, 1)], *[F.lit(x).alias(f"free{half}") for half, x in enumerate(free)])
        rows = rows.select("*", *[F.col("spelling").cast("double").alias(f"lower{half}") for half in (0, 1)])
        contexts = None
    else:
        contexts = found.groupBy(*words[:-1]).agg(*sums)
        contexts = contexts.select(*words[:-1], "t0", "t1", *[F.when(F.col(f"t{h}") > 0, F.ln(F.col(f"d{h}") / F.col(f"t{h}"))).otherwise(0.0).alias(f"free{h}") for h in (0, 1)])
        rows = found.join(contexts, words[:-1]).join(lower.select(*words[1:], F.col("p0").alias("lower0"), F.col("p1").alias("lower1")), words[1:])
    # An n-gram that only the other half has is as likely as by its last words alone.
    p = [
        F.when(F.col(f"n{h}") > 0, F.ln((F.col(f"n{h}") - taken[h]) / F.col(f"t{h}") + F.exp(F.col(f"free{h}") + F.col(f"lower{h}"))))
        .otherwise(F.col(f"free{h}") + F.col(f"lower{h}"))
        .alias(f"p{h}")
        for h in (0, 1)
    ]
    rows = rows.select(*words, "uses", "free0", "free1", "lower0", "lower1", *p)
    values = rows.select(key_of(words).alias("key"), "uses", *[(F.col(f"p{h}") - F.col(f"free{h}") - F.col(f"lower{h}")).alias(f"v{h}") for h in (0, 1)])
    if contexts is not None:
        contexts = contexts.select(key_of(words[:-1]).alias("key"), F.lit(0).cast("long").alias("uses"), F.col("free0").alias("v0"), F.col("free1").alias("v1"))
    return rows.select(*words, "p0", "p1"), values, contexts, free


def learn_values(trusted: DataFrame, spelling: np.ndarray) -> tuple[DataFrame, list[float], int]:
    """The value of every n-gram of trusted text in both models, the share left to spellings, and the number of words."""
    form = "a long, b long, c long, half int, spelling float"
    triples = trusted.select("text", "half").mapInArrow(count_triples(spelling), form).groupBy(*WORDS)
    triples = triples.agg(F.count_if(F.col("half") == 0).alias("n0"), F.count_if(F.col("half") == 1).alias("n1"), F.max("spelling").alias("spelling"))
    triples = stage(triples.withColumn("uses", F.col("n0") + F.col("n1")), "word-triples")
    # A shorter n-gram counts once for every word that it follows.
    shorter = [F.count_if(F.col("n0") > 0).alias("n0"), F.count_if(F.col("n1") > 0).alias("n1"), F.max("spelling").alias("spelling"), F.sum("uses").alias("uses")]
    pairs = stage(triples.groupBy("b", "c").agg(*shorter), "word-pairs")
    single = stage(pairs.groupBy("c").agg(*shorter), "single-words")
    lower, values, _, free = one_order(single, None, ["c"])
    lower, more, before, _ = one_order(pairs, lower, ["b", "c"])
    lower = stage(lower, "pair-probabilities")
    _, most, between, _ = one_order(triples, lower, WORDS)
    values = values.union(before).union(more).union(between).groupBy("key").agg(F.sum("uses").alias("uses"), *[F.sum(f"v{h}").alias(f"v{h}") for h in (0, 1)])
    # Triples are no contexts, so each has its whole value already and needn't be shuffled again.
    values = values.union(most).select("key", "uses", *[F.col(f"v{h}").cast("float").alias(f"v{h}") for h in (0, 1)])
    return stage(values, "n-gram-values", lasting=True), free, single.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]


class WideBitmap(Bitmap):
    BITS = 1 << 28


def document_values(spelling: np.ndarray, free: list[float], frequent: KeyIndex, values: np.ndarray, others: Bitmap) -> Callable[[pa.Array], dict]:
    """The function from texts to their size, the log probability by spelling and frequent n-grams, and the keys of other n-grams."""

    def one(part: TextSlice) -> dict:
        words, text, scores, sizes = sequences(part, spelling)
        n = len(part)
        # The first of a text's two starts comes before no word.
        later = np.flatnonzero(text[1:] == text[:-1]) + 1
        where, keys = [text[later]], [words[later]]
        for size in (2, 3):
            same = text[size - 1 :] == text[: 1 - size]
            key = words[size - 1 :].copy()
            for back in range(1, size):
                key ^= turned(words[size - 1 - back : len(words) - back], TURN * back)
            where.append(text[size - 1 :][same])
            keys.append(key[same])
        where, keys = np.concatenate(where), np.concatenate(keys)
        at = frequent.find(keys)
        known = at >= 0
        rare = np.flatnonzero(~known)
        rare = rare[others.has(keys[rare])]
        rare = rare[np.argsort(where[rare], kind="stable")]
        base, targets = np.bincount(text, scores, minlength=n), np.bincount(text, minlength=n) - 2
        by_half = {f"p{h}": base + targets * free[h] + np.bincount(where[known], values[at[known], h], minlength=n) for h in (0, 1)}
        return {"size": np.bincount(text, sizes, minlength=n).astype(np.int64), "rare": lists(where[rare], keys[rare], n)} | by_half

    return lambda texts: joined([one(part) for part in text_slices(texts)])


def perplexities(docs: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """Each document's size, perplexity and whether it is trusted, beside ``row``."""
    trusted = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("_trusted")).distinct()
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    learned = docs.join(trusted, docs["doc_id"] == trusted["_trusted"], "left_semi").select("text", half.alias("half"))
    # The tables of counts are many times as large as the text, so they go as soon as the values are written.
    with temporary_tables(docs.sparkSession):
        learned = stage(learned, "trusted-texts")
        spelling = log_probabilities(summed(learned.select("text"), count_ngrams, KINDS**ORDER)).astype(np.float32)
        values, free, total = learn_values(learned, spelling)

    often = F.col("uses") >= max(FREQUENT * total, 1)
    frequent = values.where(often).select("key", "v0", "v1").toArrow()
    index, known = KeyIndex(frequent["key"].to_numpy().view(np.uint64)), np.column_stack([frequent["v0"].to_numpy(), frequent["v1"].to_numpy()])
    others = WideBitmap(values.where(~often), "key")
    form = "size long, rare array<long>, p0 double, p1 double"
    found = with_results(docs, lambda: document_values(spelling, free, index, known, others), form, list(dict.fromkeys([*columns, "doc_id", "lang"])))
    found = stage(found.withColumn("at", F.monotonically_increasing_id()), "frequent-n-grams")
    rare = found.select("at", F.explode("rare").alias("key")).join(values.where(~often), "key")
    rare = rare.groupBy(F.col("at").alias("_at")).agg(F.sum("v0").alias("r0"), F.sum("v1").alias("r1"))
    p0, p1 = (F.col(f"p{h}") + F.coalesce(f"r{h}", F.lit(0.0)) for h in (0, 1))
    own = F.pmod(F.xxhash64("row.doc_id"), F.lit(2))
    score = F.when(F.col("_trusted").isNull(), (p0 + p1) / 2).when(own == 0, p1).otherwise(p0)
    found = found.join(rare, found["at"] == rare["_at"], "left").join(trusted, F.col("row.doc_id") == trusted["_trusted"], "left")
    perplexity = F.when(F.col("size") > 0, F.exp(-score / F.col("size"))).otherwise(1.0)
    found = found.select("row", "size", perplexity.alias("perplexity"), F.col("_trusted").isNotNull().alias("trusted"))
    return stage(found, "perplexities", lasting=True)


def judge_fluency(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, quantile: float = QUANTILE) -> DataFrame:
    """Each document's perplexity, its language's threshold and the verdict beside ``row``, its own columns.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``
    and ``quality`` (1: trusted).  The models and the thresholds come from all
    trusted documents.  Perplexity is for each byte.  A language without trusted
    documents, and a null one, has the threshold of all of them together.  Null
    texts and those without a word have perplexity 1 and are not kept.  Without
    any trusted document all other texts are kept.  Repeated rows are judged alike.
    """
    ship_package(docs.sparkSession)
    with temporary_tables(docs.sparkSession):
        found = perplexities(docs, labels, keep or docs.columns)

    # Perplexities are counted in steps of a thousandth, so that a language of any size has few of them.
    steps = found.where("trusted and size > 0").groupBy("row.lang", F.round(F.ln("perplexity"), 3).alias("step")).count()
    limits = steps.rollup("lang").agg(F.grouping("lang").alias("all"), (F.exp(F.percentile("step", F.lit(quantile), F.col("count"))) * SLACK).alias("threshold"))
    limits = limits.where("all = 1 or lang is not null").collect()
    general = next((x["threshold"] for x in limits if x["all"]), None)
    threshold = F.lit(float("inf") if general is None else general)
    for x in limits:
        if not x["all"]:
            threshold = F.when(F.col("row.lang") == x["lang"], F.lit(x["threshold"])).otherwise(threshold)
    found = found.withColumn("threshold", threshold)
    kept = (F.col("size") > 0) & (F.col("perplexity") <= F.col("threshold"))
    return found.select(F.struct(*[F.col("row")[c].alias(c) for c in keep or docs.columns]).alias("row"), "perplexity", "threshold", kept.alias("kept"))

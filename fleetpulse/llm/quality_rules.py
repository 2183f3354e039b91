"""Quality rules: plain counts, and a likelihood ratio of hashed n-grams.

Two multinomials over hashed n-grams (one and two tokens) are compared: one
counted on trusted documents, one on the whole raw corpus.  A document's score
is the mean log ratio of its n-grams, so it does not grow with its length, and
every document at or above the threshold is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tasks import joined, labelled, summed, with_results
from fleetpulse.llm.words import TextSlice, Words, distinct, text_slices, words_of

BUCKETS = 1 << 16
TRUSTED_BOUND = 20_000
# A document goes when its n-grams are this much likelier in the raw corpus than in trusted text.
THRESHOLD = -0.4
MIN_WORDS = 50
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
# Token kinds: 0 space and controls, 1 letters, digits and all beyond ASCII, 2 other signs.
KINDS = np.full(256, 2, np.uint8)
KINDS[:33] = 0
KINDS[[*b"0123456789_", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def repeated(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks every value that its text holds twice or more, in the order given."""
    order = np.lexsort((values, text))
    same = (text[order][1:] == text[order][:-1]) & (values[order][1:] == values[order][:-1])
    out = np.zeros(len(text), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def rule_counts(part: TextSlice) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, for each text of a slice."""
    words = words_of(part)
    n_words = words.counts
    # Code points in words: every byte but those that continue a character.
    points = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80, dtype=np.int64)])
    chars = np.bincount(words.text, points[words.ends] - points[words.starts], minlength=len(part))
    # Lines that hold a word; equal lines of one text count from the second on.
    starts, ends = part.runs(part.data != 10)
    holds = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    lines = part.texts_of(starts[holds])
    once, _ = distinct(lines, part.hashes(starts[holds], ends[holds]))
    n_lines = np.bincount(lines, minlength=len(part)) - np.bincount(once, minlength=len(part))
    window, first = words.windows(3)
    first = first[repeated(words.text[first], window)]
    covered = np.zeros(len(words.text), bool)
    for j in range(3):
        covered[first + j] = True
    n_repeat = np.bincount(words.text[covered], minlength=len(part))
    return {
        "n_words": n_words,
        "word_chars": chars.astype(np.int64),
        "n_symbols": part.sum_by_text(SYMBOLS[part.data]),
        "n_dup_lines": n_lines,
        "n_repeat_words": n_repeat,
        "base_failed": (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words),
    }


def ngram_buckets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all one- and two-token n-grams and the text each is in."""
    starts, ends = part.runs(KINDS[part.data])
    tokens = Words(part, starts, ends, part.texts_of(starts))
    pairs, first = tokens.windows(2)
    return np.concatenate([tokens.hashes, pairs]) % np.uint64(BUCKETS), np.concatenate([tokens.text, tokens.text[first]])


def count_ngrams(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Counts by bucket: of all texts, then of those marked as trusted."""
    out = np.zeros(2 * BUCKETS)
    for batch in batches:
        trusted = np.asarray(batch.column(1).fill_null(0)) == 1
        for part in text_slices(batch.column(0)):
            bucket, text = ngram_buckets(part)
            bucket = bucket.astype(np.int64)
            out[:BUCKETS] += np.bincount(bucket, minlength=BUCKETS)
            out[BUCKETS:] += np.bincount(bucket[trusted[part.first + text]], minlength=BUCKETS)
    return out


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """Log of trusted over raw probability for each bucket.

    One is added to each trusted count and, as the raw corpus is larger, as much
    more to each raw one: a bucket with little evidence tells little.
    """
    raw, trusted = counts[:BUCKETS], counts[BUCKETS:]
    if not trusted.any():
        return np.zeros(BUCKETS)
    return np.log(trusted + 1) - np.log(raw * trusted.sum() / raw.sum() + 1)


def judge(ratio: np.ndarray, threshold: float) -> Callable[[pa.Array], dict[str, np.ndarray]]:
    """The function that counts, scores and decides for a batch of texts."""

    def find(texts: pa.Array) -> dict[str, np.ndarray]:
        found = []
        for part in text_slices(texts):
            bucket, text = ngram_buckets(part)
            n = np.bincount(text, minlength=len(part))
            score = np.bincount(text, ratio[bucket.astype(np.int64)], minlength=len(part)) / np.maximum(n, 1)
            x = rule_counts(part)
            found.append(x | {"score": score, "kept": ~x["base_failed"] & (score >= threshold)})
        return joined(found)

    return find


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: list[str] | None = None,
    threshold: float = THRESHOLD,
    trusted_bound: int = TRUSTED_BOUND,
) -> DataFrame:
    """Each document's counts, score and verdict beside ``row``, the document's own columns.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1: trusted).  The trusted multinomial is counted on at most
    ``trusted_bound`` documents, the raw one on all.  Null and empty texts have
    no words, score 0 and are not kept.  Repeated rows are judged alike, each
    on its own.  Without trusted documents all scores are 0 and only the fixed
    rules decide.
    """
    marked = labelled(docs.select("doc_id", "text"), labels, "quality", trusted_bound)
    ratio = log_ratio(summed(marked.select("text", "_label"), count_ngrams, 2 * BUCKETS))
    return with_results(docs, lambda: judge(ratio, threshold), f"{RULES}, score double, kept boolean", keep)


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    return judge_quality(docs, labels).where(F.col("kept")).select("row.*")

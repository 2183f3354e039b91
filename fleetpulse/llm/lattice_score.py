"""Subword lattice likelihood: a document's probability over all ways to cut it into pieces.

The lattice of a word has an edge for each piece of an existing vocabulary that
it holds, and one edge for the whole word if training text has it.  A forward
pass in log space over the word's bytes sums up all paths.  As no piece reaches
over a space, a document's probability is the product of its words' and one end,
so each distinct word of the corpus is worked out once.  Training text gives the
pieces their probabilities, by expected counts over all segmentations.  Whole
words are counted for each language, and a document's probability is the mean
over the languages' models.  A plain word-count score is given beside it.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import ship_package, stage
from fleetpulse.llm.tasks import KeyIndex, joined, spread, summed, with_results
from fleetpulse.llm.words import TextSlice, Words, lists, mix, text_slices, words_of

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
# Texts are lower-cased from A to Z only.
CAPITALS = re.compile("[A-Z]")
STARTS_WORD = np.uint64(0xA5A5A5A5DEADBEEF)
# Words of at least this share of all tokens, at most a million, are sent to every task.
FREQUENT = 1e-6
# Languages with a model of their own, those of most documents; all others share one.
LANGUAGES = 8
# Rounds of fitting on frequent words before the one over all training text.
FIRST_ROUNDS = 6
LEAST_COUNT = 0.01
SLICE = 1 << 21
NEVER = np.float32(-1e30)
# Words of more bytes are worked out one by one, with only the pieces that they hold.
LONG = 1024
COUNTS = [f"n{k}" for k in range(LANGUAGES + 1)]
TOTALS = [f"total{k}" for k in range(LANGUAGES + 1)]


def vocabulary_pieces(path: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Byte strings of a vocabulary, whether each begins a word, and first probabilities from their scores.

    Single bytes are added, so that every word can be cut into pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces: dict[tuple[bytes, bool], float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
            text, begins = model.id_to_piece(i), model.id_to_piece(i).startswith(WORD_START)
            word = text.removeprefix(WORD_START)
            if WORD_START not in word and not CAPITALS.search(word):
                # Scores fall by one from each merge to the next; frequency falls about as one over the rank.
                pieces[word.encode(), begins] = 1 / (10 - model.get_score(i))
    for b in range(256):
        pieces.setdefault((bytes([b]), False), 1e-6)
    return [x for x, _ in pieces], np.array([x for _, x in pieces]), np.array([*pieces.values()])


def path_sums(begins: np.ndarray, ends: np.ndarray, scores: np.ndarray, last: int) -> np.ndarray:
    """For each node up to ``last`` the log of the summed probability of all paths from node 0."""
    order = np.argsort(ends, kind="stable")
    bounds = np.searchsorted(ends[order], np.arange(last + 2)).tolist()
    begins, scores = begins[order], scores[order].astype(float)
    sums = array("d", [0.0])
    for first in range(1, last + 1, 1 << 16):
        # Lists are quicker than arrays here, but take more memory.
        nodes = range(first, min(first + (1 << 16), last + 1))
        at = bounds[first]
        some = slice(at, bounds[nodes[-1] + 1])
        begin, score = begins[some].tolist(), scores[some].tolist()
        for node in nodes:
            paths = [sums[begin[i]] + score[i] for i in range(bounds[node] - at, bounds[node + 1] - at)]
            most = max(paths, default=float(NEVER))
            sums.append(most + log(sum([exp(x - most) for x in paths])) if len(paths) > 1 else most)
    return np.array(sums)


@dataclass
class Lattice:
    """The pieces' keys and log probabilities, and the lengths that pieces have; the last score belongs to no piece."""

    keys: np.ndarray
    scores: np.ndarray
    alone: int
    sizes: list[int]

    def __post_init__(self) -> None:
        self.index = KeyIndex(self.keys)

    def forward(self, part: TextSlice, starts: np.ndarray, lengths: np.ndarray, edges: list | None = None) -> tuple[np.ndarray, list]:
        """Log probability of each word, the longest first, and of its beginnings by length.

        ``edges`` receives (end, length, piece) for every length of a last piece.
        """
        before = [np.full(len(starts), self.scores[self.alone], np.float32)]
        out = np.zeros(len(starts), np.float32)
        counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 2 if len(lengths) else 1), side="right")
        for end in range(1, len(counts) - 1):
            n = counts[end]
            paths = []
            for length in self.sizes[: bisect_right(self.sizes, end)]:
                at = starts[:n] + end
                keys = part.hashes(at - length, at)
                tries = [(keys, before[end - length][:n])]
                if length == end:
                    tries.append((mix(keys ^ STARTS_WORD), np.float32(0)))
                for key, score in tries:
                    piece = self.index.find(key)
                    if edges is not None:
                        edges.append((end, length if key is keys else 0, piece))
                    paths.append(self.scores[piece] + score)
            paths = np.array(paths)
            most = paths.max(axis=0)
            before.append(np.log(np.exp(paths - most).sum(axis=0)) + most)
            done = slice(counts[end + 1], n)
            out[done] = before[-1][done]
        return out, before

    def long_word(self, part: TextSlice, start: int, length: int, uses: np.ndarray | None = None) -> float:
        """Log probability of one word; its expected number of uses of each piece is added to ``uses``.

        Node 0 comes before the word's start mark, node 1 after it, and one more after each byte.
        """
        begins, ends, pieces = [np.array([0])], [np.array([1])], [np.array([self.alone])]
        for size in self.sizes[: bisect_right(self.sizes, length)]:
            at = np.arange(start, start + length - size + 1)
            keys = part.hashes(at, at + size)
            piece = self.index.find(np.append(keys, mix(keys[:1] ^ STARTS_WORD)))
            held = np.flatnonzero(piece >= 0)
            first = np.where(held < len(at), held + 1, 0)
            begins.append(first)
            ends.append(np.maximum(first, 1) + size)
            pieces.append(piece[held])
        begins, ends, pieces = map(np.concatenate, (begins, ends, pieces))
        before = path_sums(begins, ends, self.scores[pieces], length + 1)
        if uses is not None:
            after = path_sums(length + 1 - ends, length + 1 - begins, self.scores[pieces], length + 1)[::-1]
            uses += np.bincount(pieces, np.exp(before[begins] + self.scores[pieces] + after[ends] - before[-1]), minlength=len(uses))
        return before[-1]

    def expected(self, part: TextSlice, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece when every word is written once."""
        edges: list = []
        total, before = self.forward(part, starts, lengths, edges)
        after = [np.where(lengths[: len(x)] == end, np.float32(0), NEVER) for end, x in enumerate(before)]
        uses = np.zeros(len(self.scores))
        for end, length, piece in reversed(edges):
            # Only words that hold the piece; a length of 0 means that it begins the word.
            held = np.flatnonzero(piece >= 0)
            piece = piece[held]
            path = self.scores[piece] + after[end][held]
            begin = before[end - length][held] if length else np.float32(0)
            uses += np.bincount(piece, np.exp(begin + path - total[held]), minlength=len(uses))
            if length:
                after[end - length][held] = np.logaddexp(after[end - length][held], path)
        uses[self.alone] += np.exp(before[0] + after[0] - total).sum()
        return uses

    def fitted(self, uses: np.ndarray) -> Lattice:
        """The same pieces with probabilities from expected counts."""
        uses = uses[:-1] + LEAST_COUNT
        return Lattice(self.keys, np.append(np.log(uses / uses.sum()), NEVER).astype(np.float32), self.alone, self.sizes)


def first_lattice(path: str) -> Lattice:
    pieces, begins, weights = vocabulary_pieces(path)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])
    keys = TextSlice(0, np.frombuffer(b"".join(pieces), np.uint8), bounds).hashes(bounds[:-1], bounds[1:])
    keys = np.where(begins, mix(keys ^ STARTS_WORD), keys)
    alone = next(i for i, x in enumerate(pieces) if not x)
    return Lattice(keys, np.append(np.log(weights / weights.sum()), NEVER).astype(np.float32), alone, sorted({len(x) for x in pieces if x}))


def distinct_words(part: TextSlice) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A slice's words; hash, start and length of the distinct ones; and which of these each word is."""
    words = words_of(part)
    keys, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    return words, keys, words.starts[first], (words.ends - words.starts)[first], place


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's distinct words, by hash and spelled out, with their number in each group of texts to learn from."""
    index, counts, letters, lengths = KeyIndex(), np.zeros((0, LANGUAGES + 1), np.int64), [], [np.zeros(0, np.int64)]
    for batch in batches:
        group = np.asarray(batch.column(1).fill_null(-1))
        for part in text_slices(batch.column(0), lower=True, size=SLICE):
            words, keys, starts, sizes, place = distinct_words(part)
            new = index.find(keys) < 0
            index.add(keys[new])
            letters.append(spread(part.data, starts[new], sizes[new]))
            lengths.append(sizes[new])
            counts = np.concatenate([counts, np.zeros((new.sum(), LANGUAGES + 1), np.int64)])
            at, of = index.find(keys), group[part.first + words.text]
            for k in np.unique(of[of >= 0]):
                counts[at, k] += np.bincount(place[of == k], minlength=len(keys))
    if len(index):
        letters, lengths = np.concatenate(letters), np.concatenate(lengths)
        starts = np.cumsum(lengths) - lengths
        for at in range(0, len(index), 1 << 16):
            some = slice(at, at + (1 << 16))
            ends = np.concatenate([[0], np.cumsum(lengths[some])]).astype(np.int64)
            spelled = [None, pa.py_buffer(ends), pa.py_buffer(spread(letters, starts[some], lengths[some]))]
            words = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, spelled).cast(pa.string())
            columns = [index.keys[some].view(np.int64), words, *counts[some].T]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["key", "word", *COUNTS])


def by_length(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts of a slice, each a single word, from the longest on: start, length, place in the slice."""
    lengths = np.diff(part.offsets)
    order = np.argsort(-lengths, kind="stable")
    return part.offsets[:-1][order], lengths[order], order


def expected_uses(lattice: Lattice, words: pa.Array) -> np.ndarray:
    """Expected number of uses of each piece when every word of a list is written once."""
    total = np.zeros(len(lattice.scores))
    for part in text_slices(words):
        starts, lengths, _ = by_length(part)
        long = np.count_nonzero(lengths > LONG)
        for start, length in zip(starts[:long], lengths[:long], strict=True):
            lattice.long_word(part, start, length, total)
        total += lattice.expected(part, starts[long:], lengths[long:])
    return total


@dataclass
class WordModel:
    """Probabilities of words for each group of documents.

    A group's discounted counts come first; what the discount leaves goes to the
    counts of all groups, and what theirs leaves to the lattice.
    """

    lattice: Lattice
    tokens: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    all_kinds: int
    discount: float

    def lattice_scores(self, words: pa.Array) -> np.ndarray:
        """Natural log of each word's probability by its pieces alone."""
        out = np.zeros(len(words))
        for part in text_slices(words):
            starts, lengths, order = by_length(part)
            long = np.count_nonzero(lengths > LONG)
            apart = [self.lattice.long_word(part, *x) for x in zip(starts[:long], lengths[:long], strict=True)]
            out[part.first + order] = np.append(apart, self.lattice.forward(part, starts[long:], lengths[long:])[0])
        return out

    def scores(self, pieces: Column, counts: list[Column]) -> list[Column]:
        """Log10 probability of a word in each group, from its lattice score and its counts."""

        def with_count(n: Column, total: int, kinds: int, other: Column) -> Column:
            """Natural log of a count's share and what the discount leaves to ``other``, also a logarithm.

            Beside a count, a probability too small for a double changes nothing;
            without one, the logarithm is kept as it is.
            """
            if not (total and kinds):
                return other
            other = other + float(np.log(self.discount * kinds / total))
            return F.when(n > 0, F.ln((n - self.discount) / total + F.exp(other))).otherwise(other)

        everywhere = with_count(sum(counts[1:], counts[0]), int(self.tokens.sum()), self.all_kinds, pieces)
        return [with_count(n, int(t), int(k), everywhere) / float(np.log(10)) for n, t, k in zip(counts, self.tokens, self.kinds, strict=True)]


def look_up(frequent: KeyIndex, counts: np.ndarray, scores: np.ndarray) -> Callable[[pa.Array], dict]:
    """The function from texts to sums over their frequent words and the keys of the others."""
    base = np.log10(counts + 1.0)

    def one(part: TextSlice) -> dict:
        words = words_of(part)
        at = frequent.find(words.hashes)
        text, found, n = words.text[at >= 0], at[at >= 0], len(part)
        totals = {c: np.bincount(text, scores[found, k], minlength=n) for k, c in enumerate(TOTALS)}
        return totals | {
            "n_tokens": words.counts + 1,
            "n_seen": np.bincount(text, minlength=n),
            "base": np.bincount(text, base[found], minlength=n),
            "rare": lists(words.text[at < 0], words.hashes[at < 0], n),
        }

    return lambda texts: joined([one(part) for part in text_slices(texts, lower=True)])


def learn_words(texts: DataFrame, tokenizer_dir: str | None) -> tuple[DataFrame, WordModel]:
    """All words of ``texts`` (text, group or null) with training counts and lattice scores, and the model."""
    form = "key long, word string, " + ", ".join(f"{c} long" for c in COUNTS)
    sums = [F.sum(c).alias(c) for c in COUNTS]
    words = stage(texts.mapInArrow(count_words, form).groupBy("key").agg(F.max("word").alias("word"), *sums), "word-counts")
    n = sum((F.col(c) for c in COUNTS[1:]), F.col(COUNTS[0]))
    kinds = [F.count_if(F.col(c) > 0) for c in COUNTS]
    size = np.array(words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in COUNTS], *kinds, F.count_if(n > 0), F.count_if(n == 1), F.count_if(n == 2)).first())
    ends = np.zeros(LANGUAGES + 1, np.int64)
    for x in texts.where("group is not null").groupBy("group").count().collect():
        ends[x["group"]] = x["count"]
    tokens, kinds, (all_kinds, once, twice) = size[: len(ends)], size[len(ends) : -3], size[-3:].tolist()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)

    lattice = first_lattice(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    learned = words.where(n > 0)
    if all_kinds:
        # The first rounds take frequent words only, which are few; the last one takes all.
        some = learned.where(n >= FREQUENT * int(tokens.sum())).select("word").toArrow()["word"].combine_chunks()
        for _ in range(FIRST_ROUNDS):
            lattice = lattice.fitted(expected_uses(lattice, some))
        start = lattice
        lattice = lattice.fitted(
            summed(learned.select("word"), lambda batches: sum((expected_uses(start, x.column(0)) for x in batches), np.zeros(len(start.scores))), len(start.scores))
        )
    model = WordModel(lattice, tokens + ends, ends, kinds, all_kinds, discount)
    scored = with_results(words, lambda: lambda x: {"pieces": model.lattice_scores(x)}, "pieces double", ["key", *COUNTS], "word")
    return stage(scored.select("row.*", "pieces"), "word-scores"), model


def score_documents(docs: DataFrame, learned: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probabilities of every document under the lattice model and under plain word counts.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and a boolean column named by
    ``learned`` that marks the documents to learn from; their languages are
    used, those of others are not.  Words are lower-cased from A to Z, and each
    document ends with one more token.  Returns ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word counts) and ``score``.  Null and empty texts
    consist of their end.  Repeated rows are scored alike.  Without any text to
    learn from, the pieces' own scores are used.
    """
    ship_package(docs.sparkSession)
    mark = F.coalesce(F.col(learned), F.lit(False))
    ready = docs.select("doc_id", mark.alias("learned"), "text", F.when(mark, F.coalesce("lang", F.lit(""))).alias("lang"))
    common = ready.where("learned and lang != ''").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    group = F.when(F.col("lang").isNotNull(), F.lit(LANGUAGES))
    for k, x in enumerate(common):
        group = F.when(F.col("lang") == x["lang"], F.lit(k)).otherwise(group)
    words, model = learn_words(ready.select("text", group.alias("group")), tokenizer_dir)
    total, ends = int(model.tokens.sum()), int(model.ends.sum())

    counts = [F.col(c) for c in COUNTS]
    n = sum(counts[1:], counts[0])
    often = n >= max(FREQUENT * total, 1)
    frequent = words.where(often).select("key", n.alias("n"), *[x.alias(c) for x, c in zip(model.scores(F.col("pieces"), counts), TOTALS, strict=True)]).toArrow()
    index = KeyIndex(frequent["key"].to_numpy().view(np.uint64))
    known, scores = frequent["n"].to_numpy(), np.column_stack([frequent[c].to_numpy() for c in TOTALS])

    form = "n_tokens long, n_seen long, base double, rare array<long>, " + ", ".join(f"{c} double" for c in TOTALS)
    found = with_results(ready, lambda: look_up(index, known, scores), form, ["doc_id", "learned"])
    found = stage(found.withColumn("at", F.monotonically_increasing_id()), "frequent-word-scores")
    rare = found.select("at", F.explode("rare").alias("key")).join(words.where(~often), "key")
    rare = rare.select("at", n.alias("n"), *[x.alias(c) for x, c in zip(model.scores(F.col("pieces"), counts), TOTALS, strict=True)])
    rare = rare.groupBy(F.col("at").alias("_at")).agg(
        F.count_if(F.col("n") > 0).alias("rare_seen"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"), *[F.sum(c).alias(f"rare_{c}") for c in TOTALS]
    )
    per_token = float(np.log10(total + model.all_kinds + (ends > 0) + 1))
    none = F.lit(0.0)
    # The mean over groups, each weighted by its share of documents.
    used = [k for k in range(LANGUAGES + 1) if model.ends[k]] or [0]
    share = [float(np.log10(model.ends[k] / ends) + np.log10(model.ends[k] / model.tokens[k])) if ends else 0.0 for k in used]
    by_group = [F.col(TOTALS[k]) + F.coalesce(f"rare_{TOTALS[k]}", none) + x for k, x in zip(used, share, strict=True)]
    return (
        found.join(rare, found["at"] == rare["_at"], "left")
        .select("*", F.array(*by_group).alias("by_group"))
        .select("*", F.array_max("by_group").alias("best"))
        .select(
            "row.doc_id",
            "row.learned",
            "n_tokens",
            (F.col("n_seen") + F.coalesce("rare_seen", F.lit(0)) + int(ends > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rare_base", none) + float(np.log10(ends + 1)) - F.col("n_tokens") * per_token).alias("base_score"),
            (F.col("best") + F.log10(F.aggregate("by_group", none, lambda total, x: total + F.pow(F.lit(10.0), x - F.col("best"))))).alias("score"),
        )
    )

"""Toxicity: misspelling-tolerant lexicon matching with a look at each match's surroundings.

The lexicon is learned: words found in toxic labelled documents far more often
than in others.  Its trie is intersected with a Levenshtein automaton that
allows one edit, which gives one deterministic automaton for all terms; its
states are made when a text first needs them.  A matched word counts as quoted
when quotation marks enclose it or a word of reporting stands near it.  A
logistic model turns a document's matches into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tasks import labelled, with_results
from fleetpulse.llm.words import TextSlice, distinct, text_slices

LABEL_BOUND = 40_000
LEXICON_BOUND = 1_000
# How much likelier a word must be in toxic documents than in others, and the least
# evidence for it: the number of toxic documents that hold it times the log of those odds.
MIN_ODDS = 20.0
MIN_EVIDENCE = 20.0
# Terms shorter than this must match exactly.
FUZZY_LENGTH = 5
CONTEXT_WORDS = 6
REPORTING = ("said", "says", "wrote", "quoted", "called", "word", "dijo", "palabra", "sagte", "wort", "dit", "mot")
TOXIC_FROM = 0.3
# A word one edit from a term counts for this share of the term.
NEAR_SHARE = 0.5
FEATURES = ("said", "quoted")

# Marks that open or close a quotation, beside the letters' range.
QUOTES = [ord(x) for x in "\"“”„«»‘’"]


@dataclass
class Lexicon:
    """Terms and how strongly each speaks for toxic text."""

    terms: list[str]
    weights: np.ndarray
    fuzzy: np.ndarray


@dataclass
class FuzzyTrie:
    """The product of a lexicon's trie and a Levenshtein automaton for one edit."""

    lexicon: Lexicon
    children: list[dict[int, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        letters = sorted({c for x in self.lexicon.terms for c in x})
        self.letter = {c: i + 1 for i, c in enumerate(letters)}
        self.classes = np.zeros(0x110000, np.uint16)
        for c, i in self.letter.items():
            self.classes[ord(c)] = i
            if len(c.upper()) == 1:
                self.classes[ord(c.upper())] = i
        for k, term in enumerate(self.lexicon.terms):
            node = 0
            for c in term:
                if self.letter[c] not in self.children[node]:
                    self.children[node][self.letter[c]] = len(self.children)
                    self.children.append({})
                node = self.children[node][self.letter[c]]
            self.ends[node] = k
        self.longest = max(map(len, self.lexicon.terms), default=0) + 1
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.step = np.full((1024, len(letters) + 1), -1, np.int32)
        self.term = np.full(1024, -1, np.int32)
        self.edits = np.zeros(1024, np.int8)
        self.state(frozenset())
        self.start = self.state(self.skipped({(0, 0)}))

    def skipped(self, now: set) -> frozenset:
        """``now`` and what one left-out letter of a term adds to it."""
        return frozenset(now | {(child, 1) for node, edits in now if not edits for child in self.children[node].values()})

    def state(self, now: frozenset) -> int:
        if now not in self.states:
            k = self.states[now] = len(self.sets)
            self.sets.append(now)
            if k == len(self.step):
                self.step = np.concatenate([self.step, np.full_like(self.step, -1)])
                self.term = np.concatenate([self.term, np.full_like(self.term, -1)])
                self.edits = np.concatenate([self.edits, np.zeros_like(self.edits)])
            ends = [
                (edits, self.ends[node])
                for node, edits in now
                if node in self.ends and (not edits or self.lexicon.fuzzy[self.ends[node]])
            ]
            if ends:
                self.edits[k], self.term[k] = min(ends)
        return self.states[now]

    def follow(self, state: int, letter: int) -> int:
        """The state after one more letter: matched, put in, or put in another's place."""
        now = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                now.add((self.children[node][letter], edits))
            if not edits:
                now.add((node, 1))
                now |= {(child, 1) for child in self.children[node].values()}
        return self.state(self.skipped(now))

    def match(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The term that each word is within one edit of (-1: none) and the number of edits."""
        term, edits = np.full(len(starts), -1, np.int32), np.zeros(len(starts), np.int8)
        live = np.flatnonzero(ends - starts <= self.longest)
        state = np.full(len(live), self.start, np.int32)
        at = 0
        while live.size:
            done = ends[live] - starts[live] == at
            term[live[done]], edits[live[done]] = self.term[state[done]], self.edits[state[done]]
            live, state = live[~done], state[~done]
            letter = letters[starts[live] + at]
            after = self.step[state, letter]
            if (new := np.flatnonzero(after < 0)).size:
                for s, c in set(zip(state[new].tolist(), letter[new].tolist(), strict=True)):
                    to = self.follow(s, c)
                    self.step[s, c] = to
                after = self.step[state, letter]
            alive = after > 0  # state 0 leads nowhere
            live, state, at = live[alive], after[alive], at + 1
        return term, edits


def characters(part: TextSlice) -> TextSlice:
    """The same texts with code points in place of bytes."""
    points = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80, dtype=np.int64)])
    return TextSlice(part.first, points, begins[part.offsets])


def letter_runs(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Words made of letters; all characters beyond Latin-1's signs count as letters."""
    small = part.data | 32
    return part.runs((small >= 97) & (small <= 122) | (part.data >= 0xC0) & ~((part.data >= 0x2000) & (part.data < 0x2070)))


def matches(trie: FuzzyTrie, reporting: FuzzyTrie, part: TextSlice) -> pd.DataFrame:
    """Every lexicon match of a slice: text, term, edits, and whether its context quotes it."""
    part = characters(part)
    starts, ends = letter_runs(part)
    term, edits = trie.match(trie.classes[part.data], starts, ends)
    hit = np.flatnonzero(term >= 0)
    text = part.texts_of(starts[hit])
    if not hit.size:
        return pd.DataFrame({"text": text, "term": term[hit], "edits": edits[hit], "quoted": np.zeros(0, bool)})
    # Within a text, an odd number of marks on one line before the word puts it inside a quotation.
    marks = np.concatenate([[0], np.cumsum(np.isin(part.data, QUOTES))])
    breaks = np.concatenate([[0], np.flatnonzero(part.data == 10) + 1])
    line = np.maximum(breaks[np.searchsorted(breaks, starts[hit], side="right") - 1], part.offsets[text])
    end = np.minimum(np.append(breaks[1:], len(part.data))[np.searchsorted(breaks, starts[hit], side="right") - 1], part.offsets[text + 1])
    quoted = ((marks[starts[hit]] - marks[line]) % 2 == 1) & (marks[end] > marks[ends[hit]])
    near = np.clip(hit[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1), 0, len(starts) - 1)
    near = np.where(part.texts_of(starts[near.ravel()]).reshape(near.shape) == text[:, None], near, hit[:, None])
    said, changed = reporting.match(reporting.classes[part.data], starts[near.ravel()], ends[near.ravel()])
    quoted |= ((said >= 0) & (changed == 0)).reshape(near.shape).any(axis=1)
    return pd.DataFrame({"text": text, "term": term[hit], "edits": edits[hit], "quoted": quoted})


def features(lexicon: Lexicon) -> Callable[[pa.Array], np.ndarray]:
    """The function from a batch of texts to a row of features for each.

    They are the summed weights of a text's distinct terms, those said by the
    text itself and those it quotes.
    """
    trie = FuzzyTrie(lexicon)
    reporting = FuzzyTrie(Lexicon(list(REPORTING), np.ones(len(REPORTING)), np.zeros(len(REPORTING), bool)))

    def find(texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(FEATURES)))
        for part in text_slices(texts):
            found = matches(trie, reporting, part)
            key = found["term"] * 4 + 2 * found["quoted"] + found["edits"]
            text, key = distinct(found["text"].to_numpy(), key.to_numpy())
            np.add.at(out, (part.first + text, key // 2 % 2), lexicon.weights[key // 4] * np.where(key % 2, NEAR_SHARE, 1))
        return np.log1p(out)

    return find


def labelled_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of labelled texts, the number of toxic and of other texts of this task that hold it."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for part in text_slices(pa.array([text])):
                part = characters(part)
                whole = part.data.tobytes().decode("utf-32-le", "surrogatepass")
                for word in {whole[a:b].lower() for a, b in zip(*letter_runs(part), strict=True)}:
                    counts.setdefault(word, [0, 0])[label != 1] += 1  # toxic first
    yield pa.RecordBatch.from_pydict({"word": list(counts), "toxic": [x[0] for x in counts.values()], "other": [x[1] for x in counts.values()]})


def learn_lexicon(known: DataFrame) -> Lexicon:
    """Words that stand out in toxic documents; ``known`` has text and ``_label``, of bounded size."""
    size = known.agg(F.sum("_label"), F.count("_label")).first()
    toxic, other = (size[0] or 0) + 1, size[1] - (size[0] or 0) + 1
    odds = (F.col("toxic") / F.lit(toxic)) / ((F.col("other") + 0.5) / F.lit(other))
    counts = [F.sum("toxic").alias("toxic"), F.sum("other").alias("other")]
    words = known.select("text", "_label").mapInArrow(labelled_words, "word string, toxic long, other long").groupBy("word").agg(*counts)
    rows = (
        words.where((F.length("word") >= 3) & (F.length("word") <= 40) & (odds >= MIN_ODDS) & (F.col("toxic") * F.log(odds) >= MIN_EVIDENCE))
        .orderBy(F.desc(F.col("toxic") * F.log(odds)), "word")
        .limit(LEXICON_BOUND)
        .select("word", F.log(odds).alias("weight"))
        .collect()
    )
    terms = [x["word"] for x in rows]
    lexicon = Lexicon(terms, np.array([x["weight"] for x in rows]), np.array([len(x) >= FUZZY_LENGTH for x in terms], bool))
    # Ordinary words may lie one edit from a term; such a term must match exactly.
    near = with_results(words, lambda: nearest_terms(lexicon), "term int, edits int", ["toxic", "other"], "word")
    common = near.where("term >= 0 and edits = 1").select("term", "row.*").groupBy("term").agg(*counts).where((F.col("other") > 0) & (odds < MIN_ODDS))
    lexicon.fuzzy[[x["term"] for x in common.collect()]] = False
    return lexicon


def nearest_terms(lexicon: Lexicon) -> Callable[[pa.Array], dict[str, np.ndarray]]:
    """The function from a batch of single words to the term that each is within one edit of."""
    trie = FuzzyTrie(lexicon)

    def find(words: pa.Array) -> dict[str, np.ndarray]:
        term, edits = np.full(len(words), -1, np.int32), np.zeros(len(words), np.int32)
        for part in text_slices(words):
            at = slice(part.first, part.first + len(part))
            part = characters(part)
            term[at], edits[at] = trie.match(trie.classes[part.data], part.offsets[:-1], part.offsets[1:])
        return {"term": term, "edits": edits}

    return find


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights and bias of a logistic model by Newton steps, with a small penalty on the weights."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-4])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def scorer(lexicon: Lexicon, weights: np.ndarray) -> Callable[[pa.Array], dict[str, np.ndarray]]:
    find = features(lexicon)

    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        z = find(texts) @ weights[:-1] + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return {"score": p, "predicted": (p >= TOXIC_FROM).astype(np.int32)}

    return score


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, of which no label is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, label_bound: int = LABEL_BOUND) -> DataFrame:
    """Each document's toxicity score and verdict beside ``row``, the document's own columns.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1).  Lexicon and weights are learned from at most ``label_bound``
    labelled documents outside the held-out quarter.  Null and empty texts hold
    no term and get the score of any text without one.  If no document is
    labelled toxic, the lexicon is empty and no document is predicted toxic.
    """
    learned = labels.where(~held_out())
    known = labelled(docs.select("doc_id", "text"), learned, "toxic", label_bound).where(F.col("_label").isNotNull())
    lexicon = learn_lexicon(known)
    sample = with_results(
        known, lambda: lambda x, f=features(lexicon): dict(zip(FEATURES, f(x).T, strict=True)), ", ".join(f"{c} double" for c in FEATURES), ["_label"]
    )
    # Equal rows are counted before they come to the driver.
    table = sample.groupBy("row._label", *FEATURES).count().toPandas()
    times = np.repeat(np.arange(len(table)), table["count"])
    weights = fit_logistic(table[list(FEATURES)].to_numpy(float)[times], table["_label"].to_numpy(float)[times])
    if not lexicon.terms:
        weights = np.array([0.0] * len(FEATURES) + [-10.0])
    return with_results(docs, lambda: scorer(lexicon, weights), "score double, predicted int", keep)


def civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents not predicted to be toxic, with all their columns."""
    return score_toxicity(docs, labels).where(F.col("predicted") == 0).select("row.*")

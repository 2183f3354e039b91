"""Removing passages that an earlier document already has.

A passage counts as repeated if a window of 13 words in a row also begins in a
document with a smaller id.  Most windows occur once, and moving all of them
about would cost several times the text.  So a count-min sketch comes first:
each task counts its windows in few cells, the tasks' sketches are added up, and
only windows that the sum takes for repeated are compared exactly.  Cells are
shared, so a count may be too high but never too low, and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import ship_package
from fleetpulse.llm.tasks import joined, spread, with_results
from fleetpulse.llm.words import Words, distinct, mix, text_slices, words_of

WINDOW = 13
# A window is counted by one run of so many of its words, the one with the least hash.  Neighbouring
# windows mostly share it, which leaves far fewer things to count, and equal windows always do.
ANCHOR = 8
ROWS = 2
# Cells that one row of a task's output covers.
PART = 1 << 19
# Bounds of the sketch: it is sent to every worker.
LEAST_CELLS, MOST_CELLS = 1 << 21, 1 << 30
# Windows that a task compares among themselves at a time.
TOGETHER = 1 << 21


def anchors(words: Words, first: np.ndarray, window: int) -> np.ndarray:
    """The key by which each window, given by its first word, is counted."""
    size = min(ANCHOR, window)
    found = np.full(len(words.text) + window, np.iinfo(np.uint64).max, np.uint64)
    keys, at = words.windows(size)
    found[at] = keys
    least = found[first]
    for i in range(1, window - size + 1):
        np.minimum(least, found[first + i], out=least)
    return least


def cells(keys: np.ndarray, count: int) -> np.ndarray:
    """The cells of each key, one in every row of the sketch (the first axis)."""
    width = np.uint64(count // ROWS)
    return np.stack([mix(keys ^ np.uint64(r + 1)) % width + np.uint64(r) * width for r in range(ROWS)]).astype(np.int64)


def merged(found: np.ndarray, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells, and whether each was counted more than once."""
    packed = np.sort(found << 1 | twice)
    found = packed >> 1
    starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[: len(found)])
    ends = np.append(starts[1:], len(found))[: len(starts)]
    return found[starts], (packed[ends - 1] & 1 == 1) | (ends - starts > 1)


class KeySketch:
    """Which keys may occur in two documents or more.

    ``find`` gives the keys of a batch of ``docs``, slice by slice, each text's keys
    without repeats.  The number of cells follows from the bytes of text, up to
    ``MOST_CELLS`` (one bit each).  Beyond that more keys than needed pass for
    repeated.
    """

    def __init__(self, docs: DataFrame, find: Callable[[pa.RecordBatch], Iterable[np.ndarray]], text: str = "text") -> None:
        ship_package(docs.sparkSession)
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        self.count = count = min(MOST_CELLS, max(LEAST_CELLS, 1 << int(size // 4).bit_length()))

        def task_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, twice = np.zeros(0, np.int64), np.zeros(0, bool)
            new: list[np.ndarray] = []
            for batch in batches:
                for keys in find(batch):
                    new += list(cells(keys, count))
                if sum(map(len, new)) > TOGETHER:
                    found, twice = merged(np.concatenate([found, *new]), np.concatenate([twice, np.zeros(sum(map(len, new)), bool)]))
                    new = []
            found, twice = merged(np.concatenate([found, *new]), np.concatenate([twice, np.zeros(sum(map(len, new)), bool)]))
            edges = np.searchsorted(found, np.arange(0, count + PART, PART))
            for i in np.flatnonzero(np.diff(edges)):
                own = slice(edges[i], edges[i + 1])
                steps = np.diff((found[own] - i * PART) * 2 + twice[own], prepend=0)
                kind = np.min_scalar_type(steps.max())
                yield pa.RecordBatch.from_pydict({"part": [int(i)], "kind": [kind.str], "cells": [steps.astype(kind).tobytes()]})

        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Counts stop at 2.  Rows come ordered by part, so one part is held at a time."""
            part, counts = None, np.zeros(0, np.uint8)
            for batch in batches:
                for at, kind, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if at != part:
                        if part is not None:
                            yield pa.RecordBatch.from_pydict({"part": [part], "cells": [np.packbits(counts > 1).tobytes()]})
                        part, counts = at, np.zeros(PART, np.uint8)
                    packed = np.cumsum(np.frombuffer(data, kind), dtype=np.int64)
                    counts[packed >> 1] = np.minimum(2, counts[packed >> 1] + 1 + (packed & 1))
            if part is not None:
                yield pa.RecordBatch.from_pydict({"part": [part], "cells": [np.packbits(counts > 1).tobytes()]})

        sketches = docs.mapInArrow(task_sketch, "part long, kind string, cells binary").repartition("part").sortWithinPartitions("part")
        self.repeated = np.zeros(-(-count // PART) * PART // 8, np.uint8)
        for x in sketches.mapInArrow(add_up, "part long, cells binary").toLocalIterator():
            self.repeated[x.part * PART // 8 :][: PART // 8] = np.frombuffer(x.cells, np.uint8)

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        """The least count of each key's cells is above 1."""
        out = np.ones(len(keys), bool)
        for at in cells(keys, self.count):
            out &= (self.repeated[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return out


def window_anchors(window: int) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
    """The function from a batch of texts to what their windows are counted by."""

    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in text_slices(batch.column(0)):
            words = words_of(part)
            first = words.windows(window)[1]
            yield distinct(words.text[first], anchors(words, first, window))[1]

    return find


class RepeatSketch(KeySketch):
    """Which windows may begin in two documents or more."""

    def __init__(self, docs: DataFrame, text: str, window: int) -> None:
        super().__init__(docs.select(text), window_anchors(window), text)


def ranges(text: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows ordered by text and first word, put together where they touch: text, first word, end."""
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (at[1:] > at[:-1] + window)
    starts = np.flatnonzero(new)
    last = np.concatenate([starts[1:], [len(text)]])[: len(starts)] - 1
    return text[starts], at[starts], at[last] + window


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Spans of words that an earlier document has: ``_id``, ``_mark``, and the list ``spans`` of ``at`` and ``length``.

    ``docs`` has ``_id``, ``_mark`` and ``text``.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(RepeatSketch(docs, "text", window))
    kind = docs.schema["_id"].dataType.simpleString()
    names = ["_id", "_mark", "high", "low", "at", "length", "later"]

    def compare(ids: list, marks: list, found: list[tuple]) -> Iterator[pa.RecordBatch]:
        """Windows that an earlier document of the same task has are settled here; the first document of each
        window goes on to be compared with those of other tasks.  So no window has more rows than there are tasks."""
        ids, marks = pa.concat_arrays(ids), pa.concat_arrays(marks)
        text, at, high, low = (np.concatenate(x) for x in zip(*found, strict=True))
        rank = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)[text]
        order = np.lexsort((at, text, rank, low, high))
        text, at, high, low, rank = (x[order] for x in (text, at, high, low, rank))
        starts = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[: len(text)])
        least = np.repeat(rank[starts], np.diff(starts, append=len(text)))
        later = rank > least
        order = np.lexsort((at[later], text[later]))
        spans = ranges(text[later][order], at[later][order], window)
        here = ~later
        columns = {
            "text": np.concatenate([text[here], spans[0]]),
            # Settled spans take part in no comparison; their place spreads them over the tasks.
            "high": np.concatenate([high[here], mix((spans[0] * 31 + spans[1]).astype(np.uint64))]).view(np.int64),
            "low": np.concatenate([low[here], np.zeros(len(spans[0]), np.int32)]),
            "at": np.concatenate([at[here], spans[1]]).astype(np.int32),
            "length": np.concatenate([np.full(here.sum(), window), spans[2] - spans[1]]).astype(np.int32),
            "later": np.concatenate([np.zeros(here.sum(), bool), np.ones(len(spans[0]), bool)]),
        }
        order = np.lexsort((columns["at"], columns["text"]))
        table = {k: v[order] for k, v in columns.items()}
        for i in range(0, len(order), 1 << 17):
            own = {k: v[i : i + (1 << 17)] for k, v in table.items()}
            chosen = pa.array(own.pop("text"))
            yield pa.RecordBatch.from_arrays([ids.take(chosen), marks.take(chosen), *map(pa.array, own.values())], names=names)

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, marks, found, held, texts = [], [], [], 0, 0
        for batch in batches:
            ids.append(batch.column(0))
            marks.append(batch.column(1))
            for part in text_slices(batch.column(2)):
                words = words_of(part)
                keys, first = words.windows(window)
                repeated = sketch.value.may_repeat(anchors(words, first, window))
                keys, first = keys[repeated], first[repeated]
                # A second hash of the same words, so that 96 bits stand for a window.
                other = np.zeros(len(first), np.uint64)
                for j in range(window):
                    other = other * np.uint64(0x9E3779B97F4A7C15) + (words.hashes[first + j] >> np.uint64(7))
                begin = np.cumsum(words.counts) - words.counts
                text = words.text[first]
                found.append((text + part.first + texts, first - begin[text], keys, (mix(other) >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                held += len(first)
            texts += len(batch)
            if held > TOGETHER:
                yield from compare(ids, marks, found)
                ids, marks, found, held, texts = [], [], [], 0, 0
        if held:
            yield from compare(ids, marks, found)

    form = f"_id {kind}, _mark long, high long, low int, at int, length int, later boolean"
    rows = docs.select("_id", "_mark", "text").mapInArrow(candidates, form)
    first = F.min("_id").over(Window.partitionBy("high", "low", "later"))
    spans = rows.select("_id", "_mark", "at", "length", (F.col("later") | (F.col("_id") > first)).alias("gone")).where("gone")
    return spans.groupBy("_id", "_mark").agg(F.collect_list(F.struct("at", "length")).alias("spans"))


def kept_words(texts: pa.Array) -> dict:
    """The words of each text outside its ``spans``, joined by one space; ``texts`` has both as fields."""
    spans = texts.field("spans")
    flat = spans.flatten()
    sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    of_text = np.repeat(np.arange(len(texts)), sizes)
    at, length = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("at", "length"))
    out = []
    for part in text_slices(texts.field("text")):
        words = words_of(part)
        begin = np.cumsum(words.counts) - words.counts
        own = slice(*np.searchsorted(of_text, [part.first, part.first + len(part)]))
        change = np.zeros(len(words.text) + 1, np.int64)
        first = begin[of_text[own] - part.first] + at[own]
        np.add.at(change, first, 1)
        np.add.at(change, first + length[own], -1)
        kept = np.cumsum(change)[:-1] == 0
        text = words.text[kept]
        more = np.zeros(len(text), bool)
        more[:-1] = text[1:] == text[:-1]
        lengths = (words.ends - words.starts)[kept] + more
        data = spread(np.append(part.data, np.uint8(32)), words.starts[kept], lengths)
        data[np.cumsum(lengths)[more] - 1] = 32
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, lengths, len(part)).astype(np.int64))])
        strings = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(ends), pa.py_buffer(data.tobytes()))
        out.append({"n_words": words.counts, "n_removed": words.counts - np.bincount(text, minlength=len(part)), "kept": strings.cast(pa.string())})
    return joined(out) or {"n_words": [], "n_removed": [], "kept": pa.array([], pa.string())}


def without_repeats(docs: DataFrame, keep: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window which also begins in a document with a smaller ``doc_id``.

    Windows are judged on the texts as they come in, and repeats within one
    document stay.  Returns the rows as a struct ``row`` (columns ``keep``, all by
    default) with ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by one space.  Texts shorter than ``window`` words stay whole; null
    texts count as empty.  A null ``doc_id`` has no order: its text stays whole
    and removes nothing elsewhere.  Rows that share a ``doc_id`` don't affect each
    other.
    """
    keep = docs.columns if keep is None else keep
    rows = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        docs["doc_id"].alias("_id"),
        F.xxhash64(docs["text"]).alias("_mark"),
        docs["text"].alias("text"),
    )
    spans = repeated_spans(rows.where(F.col("_id").isNotNull()), window)
    found = rows.join(spans, ["_id", "_mark"], "left").select("row", F.struct("text", "spans").alias("both"))
    return with_results(found, lambda: kept_words, "n_words long, n_removed long, kept string", ["row"], "both").select(
        "row.row", "n_words", "n_removed", "kept"
    )

"""Benchmark decontamination: short test items found inside documents of any length.

MinHash sketches are compared only between an item and stretches of text of
about its own size, so a long document doesn't drown a short item.  Items fall
into classes by size; for each class the documents are cut into overlapping
windows of up to three times the item's length.  A window that shares a minimum
with an item makes a candidate, and exact containment of shingles decides.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import stage
from fleetpulse.llm.tasks import Bitmap, joined, with_results
from fleetpulse.llm.words import TextSlice, distinct, lists, mix, text_slices, words_of

SHINGLE_WORDS = 5
CONTAINED = 0.8
# An item that a window holds to 0.8 shares each minimum with a chance of over 1/4:
# all 48 miss it once in a million times.
HASHES = 48
FACTORS = np.random.default_rng(6).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def size_class(n: np.ndarray) -> np.ndarray:
    """The class of items with ``n`` shingles: class c holds those of more than 2^c and at most 2^(c+1)."""
    return np.maximum(np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64) - 1, 0)


def sketch_keys(minima: np.ndarray, which: int, size: np.ndarray | int) -> np.ndarray:
    """Minima as keys that differ between hash functions and size classes."""
    return mix(minima ^ np.uint64(which + 1) * np.uint64(0x9E3779B97F4A7C15) ^ np.asarray(size).astype(np.uint64) << np.uint64(32))


def item_sketches(texts: pa.Array) -> dict:
    """For each item its class, the keys of its sketch and its distinct shingles."""
    found = []
    for part in text_slices(texts, lower=True):
        shingles, text = words_of(part).shingles(SHINGLE_WORDS)
        n = np.bincount(text, minlength=len(part))
        has = np.flatnonzero(n)
        begin = (np.cumsum(n) - n)[has]
        size = size_class(n)
        keys = np.array([sketch_keys(np.minimum.reduceat(shingles * a, begin), i, size[has]) for i, a in enumerate(FACTORS)]) if has.size else np.zeros((HASHES, 0), np.uint64)
        found.append({"size": size, "keys": lists(np.repeat(has, HASHES), keys.T.ravel(), len(part)), "shingles": lists(*distinct(text, shingles), len(part))})
    return joined(found)


def window_keys(shingles: np.ndarray, n: np.ndarray, sizes: list[int], known: Bitmap) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows of ``n`` shingles a text that some item may have, with their texts."""
    texts, keys = [], []
    has = np.flatnonzero(n)
    for i, a in enumerate(FACTORS):
        minima, blocks = shingles * a, n[has]
        for c in range(sizes[-1] + 1):
            if c:  # two neighbouring blocks make one of the next size
                begin = np.cumsum(blocks) - blocks
                halves = (blocks + 1) // 2
                at = np.repeat(begin - 2 * (np.cumsum(halves) - halves), halves) + 2 * np.arange(halves.sum())
                minima, blocks = np.minimum.reduceat(minima, at), halves
            if c in sizes:
                text = np.repeat(has, blocks)
                low = minima.copy()
                for step in (1, 2):
                    same = text[step:] == text[:-step]
                    low[:-step][same] = np.minimum(low[:-step][same], minima[step:][same])
                key = sketch_keys(low, i, c)
                hit = known.has(key)
                texts.append(text[hit])
                keys.append(key[hit])
    return distinct(np.concatenate(texts), np.concatenate(keys))


def document_hits(sizes: list[int], keys: Bitmap, shingles: Bitmap) -> Callable[[pa.Array], dict]:
    """The function from texts to the sketch keys and the shingles they may share with items."""

    def one(part: TextSlice) -> dict:
        found, text = words_of(part).shingles(SHINGLE_WORDS)
        n = np.bincount(text, minlength=len(part))
        if not len(found):
            none = lists(text, found, len(part))
            return {"keys": none, "shingles": none}
        where, key = window_keys(found, n, sizes, keys)
        likely = np.bincount(where, minlength=len(part))[text] > 0
        found, text = found[likely], text[likely]
        shared = shingles.has(found)
        return {"keys": lists(where, key, len(part)), "shingles": lists(*distinct(text[shared], found[shared]), len(part))}

    return lambda texts: joined([one(part) for part in text_slices(texts, lower=True)])


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``containment``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Containment is the share of the item's distinct five-word
    shingles, A to Z in lower case, that the document holds; a pair is returned
    from ``contained`` on.  An item of fewer than five words is one shingle,
    which only a document of just these words holds;
    :func:`documents_with_phrases` finds it in others.  Null and empty texts match
    nothing, on either side.  Repeated rows give one pair; rows with a null id
    give none.
    """
    form = "size long, keys array<long>, shingles array<long>"
    items = with_results(benchmark.where("item_id is not null"), lambda: item_sketches, form, ["item_id"])
    items = stage(items.where(F.size("shingles") > 0).select("row.item_id", "size", "keys", "shingles").distinct(), "benchmark-sketches")
    sizes = sorted(x["size"] for x in items.select("size").distinct().collect()) or [0]
    item_keys = items.select("item_id", F.explode("keys").alias("key"))
    known, shingles = Bitmap(item_keys, "key"), Bitmap(items.select(F.explode("shingles").alias("key")), "key")
    hits = with_results(
        docs.where("doc_id is not null"), lambda: document_hits(sizes, known, shingles), "keys array<long>, shingles array<long>", ["doc_id"]
    )
    hits = stage(hits.where(F.size("keys") > 0).select("row.doc_id", "keys", "shingles"), "benchmark-hits")
    pairs = hits.select("doc_id", F.explode("keys").alias("key")).join(item_keys, "key").select("doc_id", "item_id").distinct()
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    return (
        pairs.join(items.select("item_id", F.col("shingles").alias("wanted")), "item_id")
        .join(hits.select("doc_id", "shingles"), "doc_id")
        .groupBy("doc_id", "item_id")
        .agg(F.max(share).alias("containment"))
        .where(F.col("containment") >= contained)
    )


def phrase_keys(window: int | None) -> Callable[[pa.Array], dict]:
    """The function from texts to keys of phrases: all of ``window`` words, or whole texts shorter than a shingle."""

    def one(part: TextSlice) -> dict:
        words = words_of(part)
        text, keys = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for size in range(1, SHINGLE_WORDS) if window is None else [window]:
            found, first = words.windows(size)
            where = words.text[first]
            wanted = slice(None) if window else words.counts[where] == size
            text, keys = np.concatenate([text, where[wanted]]), np.concatenate([keys, mix(found ^ np.uint64(size))[wanted]])
        return {"keys": lists(*distinct(text, keys), len(part))}

    return lambda texts: joined([one(part) for part in text_slices(texts, lower=True)]) or {"keys": pa.array([], pa.list_(pa.int64()))}


def documents_with_phrases(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item of fewer than five words: ``doc_id``, ``item_id``.

    So short an item may be a common phrase, which is no sign of a leak by
    itself; that is why these pairs come apart from :func:`contaminated_pairs`.
    """
    items = with_results(benchmark.where("item_id is not null"), lambda: phrase_keys(None), "keys array<long>", ["item_id", "text"])
    items = items.select("row.item_id", "row.text", F.explode("keys").alias("key"))
    items = stage(items.withColumn("size", F.size(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)")))).drop("text").distinct(), "benchmark-phrases")
    pairs = docs.sparkSession.createDataFrame([], docs.select("doc_id").schema).join(items.select("item_id"), F.lit(False))
    for size in sorted(x["size"] for x in items.select("size").distinct().collect()):
        own = items.where(F.col("size") == size).select("item_id", "key")
        known = Bitmap(own, "key")

        def hits(size=size, known=known) -> Callable[[pa.Array], dict]:
            def find(texts: pa.Array) -> dict:
                keys = phrase_keys(size)(texts)["keys"]
                kept = known.has(keys.values.to_numpy())
                ends = np.concatenate([[0], np.cumsum(kept)])[keys.offsets.to_numpy()]
                return {"keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys.values.filter(pa.array(kept)))}

            return find

        found = with_results(docs.where("doc_id is not null"), hits, "keys array<long>", ["doc_id"])
        pairs = pairs.union(found.select("row.doc_id", F.explode("keys").alias("key")).join(own, "key").select("doc_id", "item_id"))
    return pairs.distinct()


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(contaminated_pairs(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)

"""Running NumPy code over texts inside Spark tasks, and summing what the tasks count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import ship_package

SUM_PART = 1 << 16
ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}


def with_results(
    docs: DataFrame,
    compute: Callable[[], Callable[[pa.Array], dict]],
    schema: str,
    keep: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """``docs`` as a struct column ``row`` beside the columns that ``compute`` finds for each text.

    ``compute()`` runs once in each task and returns the function from a batch
    of texts to columns named as in ``schema``.  ``keep`` lists the columns that
    ``row`` holds (all by default); as they stay inside ``row``, no name clashes.
    """
    ship_package(docs.sparkSession)
    keep = docs.columns if keep is None else keep
    inner = text in keep
    chosen = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), *([] if inner else [docs[text].alias("_text")]))
    kinds = {name: ARROW.get(kind) for name, kind in (x.split() for x in schema.split(","))}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = compute()
        for batch in batches:
            row = batch.column(0)
            found = find(row.field(text) if inner else batch.column(1))
            columns = [found[c] if isinstance(found[c], pa.Array) else pa.array(found[c]).cast(kind) for c, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays([row, *columns], names=["row", *kinds])

    row = chosen.schema["row"].dataType.simpleString()
    return chosen.mapInArrow(run, f"row {row}, {schema}")


def summed(df: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """The sum over all tasks of the vector of numbers that ``count`` makes from a task's rows.

    ``length``, the vectors' length, must not depend on the data, as the sum
    comes back to the driver.  They travel in parts, and each part is summed as it arrives.
    """
    ship_package(df.sparkSession)

    def packed(at: int, part: np.ndarray) -> pa.RecordBatch:
        """Whole numbers take as few bytes as the largest of them needs."""
        whole = part.astype(np.int64)
        kind = np.min_scalar_type(whole.max()) if (whole == part).all() and whole.min() >= 0 else np.dtype(float)
        return pa.RecordBatch.from_pydict({"at": [at], "kind": [kind.str], "part": [part.astype(kind).tobytes()]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.asarray(count(batches), np.float64)
        for at in range(0, len(total), SUM_PART):
            if (part := total[at : at + SUM_PART]).any():
                yield packed(at, part)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for x in batch.to_pylist():
                part = np.frombuffer(x["part"], x["kind"]).astype(float)
                totals[x["at"]] = totals[x["at"]] + part if x["at"] in totals else part
        for at, part in totals.items():
            yield packed(at, part)

    form = "at long, kind string, part binary"
    out = np.zeros(length)
    for x in df.mapInArrow(run, form).repartition("at").mapInArrow(add, form).collect():
        part = np.frombuffer(x["part"], x["kind"])
        out[x["at"] : x["at"] + len(part)] = part
    return out


class KeyIndex:
    """Finds the position of well-mixed 64-bit keys in a growing list of distinct ones."""

    def __init__(self, keys: np.ndarray | None = None) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.full(1 << 4, -1, np.int32)
        if keys is not None:
            self.add(keys)

    def __len__(self) -> int:
        return len(self.keys)

    def add(self, keys: np.ndarray) -> None:
        """Append distinct keys that aren't in the list yet."""
        new = np.arange(len(self.keys), len(self.keys) + len(keys), dtype=np.int32)
        self.keys = np.concatenate([self.keys, keys.astype(np.uint64)])
        if 3 * len(self.keys) > len(self.slots):
            self.slots = np.full(1 << int(6 * len(self.keys)).bit_length(), -1, np.int32)
            new = np.arange(len(self.keys), dtype=np.int32)
        at = self.places(self.keys[new])
        while new.size:
            free = self.slots[at] < 0
            self.slots[at[free]] = new[free]
            placed = self.slots[at] == new
            new, at = new[~placed], (at[~placed] + 1) % len(self.slots)

    def places(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, -1 where it isn't in the list."""
        at = self.places(keys)
        out = self.slots[at]
        if not len(self.keys):
            return out
        wrong = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        at = at[wrong]
        while wrong.size:
            at = (at + 1) % len(self.slots)
            out[wrong] = self.slots[at]
            still = (out[wrong] >= 0) & (self.keys[out[wrong]] != keys[wrong])
            wrong, at = wrong[still], at[still]
        return out


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces of ``values`` that begin at ``starts``, one behind the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def joined(parts: list[dict]) -> dict:
    """The columns found for the slices of a batch, put together."""
    return {
        c: pa.concat_arrays([x[c] for x in parts]) if isinstance(parts[0][c], pa.Array) else np.concatenate([x[c] for x in parts])
        for c in (parts[0] if parts else ())
    }


class Bitmap:
    """A set of well-mixed 64-bit keys in a fixed number of bits: it may take a strange key for one of its own."""

    BITS = 1 << 24
    WORD = 1 << 15

    def __init__(self, keys: DataFrame, key: str) -> None:
        at = F.pmod(F.col(key), F.lit(self.BITS))
        parts = (
            keys.where(F.col(key).isNotNull())
            .groupBy(F.floor(at / self.WORD).alias("part"))
            .agg(F.bitmap_construct_agg(F.pmod(at, F.lit(self.WORD))).alias("bits"))
        )
        self.bits = np.zeros(self.BITS // 8, np.uint8)
        for x in parts.collect():
            self.bits[x["part"] * self.WORD // 8 :][: self.WORD // 8] = np.frombuffer(x["bits"], np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys.view(np.uint64) & np.uint64(self.BITS - 1)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def labelled(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``docs`` with a column ``_label``: the label of at most ``bound`` documents, null for the rest.

    Which documents keep their label follows from a hash of ``doc_id``.  The
    bound is what makes it safe to send the labels to every task.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(bound)
        .withColumnRenamed("doc_id", "_labelled")
    )
    return docs.join(F.broadcast(known), docs["doc_id"] == known["_labelled"], "left").drop("_labelled")

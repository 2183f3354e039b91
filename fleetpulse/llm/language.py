"""Language identification with a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a stretch of text from both ends and name a
language at every byte; a document's probabilities are the mean over all its
bytes.  The network is trained here by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tasks import joined, with_results
from fleetpulse.llm.words import text_slices

WIDTH = 8
# Bytes that the network reads at a time; a text is cut into as many stretches as it needs.
STRETCH = 64
SLICE = 1 << 18
# Documents of each language to learn from, and stretches taken from each of them.
DOCUMENTS = 400
STRETCHES = 8
GROUPS = 64
STEPS = 300
BATCH = 256
RATE = 0.02
UNKNOWN = "und"


@dataclass
class Layer:
    """Gated recurrent units: the rows of update gates, reset gates and candidates below each other."""

    of_byte: np.ndarray
    of_state: np.ndarray

    def run(self, data: np.ndarray, trace: list | None = None) -> Iterator[np.ndarray]:
        """The state after each row of ``data`` (time by stretch)."""
        w = self.of_state.shape[1]
        state = np.zeros((w, data.shape[1]), np.float32)
        for row in data:
            given, own = np.take(self.of_byte, row, axis=1), self.of_state @ state
            gates = given[: 2 * w]
            gates += own[: 2 * w]
            np.tanh(np.multiply(gates, 0.5, out=gates), out=gates)  # half of it, plus a half, is the logistic function
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:w], gates[w:]
            new = np.tanh(given[2 * w :] + reset * own[2 * w :])
            if trace is not None:
                trace.append((row, state, update, reset, new, own[2 * w :]))
            state = new + update * (state - new)
            yield state

    def gradients(self, trace: list, wanted: list[np.ndarray]) -> list[np.ndarray]:
        """Backpropagation through time; ``wanted`` holds the loss's slope at each state."""
        of_byte, of_state = np.zeros_like(self.of_byte), np.zeros_like(self.of_state)
        slope = np.zeros_like(wanted[0])
        for (row, state, update, reset, new, own), more in zip(reversed(trace), reversed(wanted), strict=True):
            slope = slope + more
            to_new = slope * (1 - update) * (1 - new * new)
            to_gates = [slope * (state - new) * update * (1 - update), to_new * own * reset * (1 - reset)]
            np.add.at(of_byte.T, row, np.concatenate([*to_gates, to_new]).T)
            through = np.concatenate([*to_gates, to_new * reset])
            of_state += through @ state.T
            slope = slope * update + self.of_state.T @ through
        return [of_byte, of_state]


@dataclass
class Network:
    languages: list[str]
    ahead: Layer
    back: Layer
    output: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.ahead.of_byte, self.ahead.of_state, self.back.of_byte, self.back.of_state, self.output]

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: time by language by stretch."""
        w = self.output.shape[1] // 2
        out = np.empty((len(data), len(self.languages), data.shape[1]), np.float32)
        for t, state in enumerate(self.ahead.run(data)):
            np.matmul(self.output[:, :w], state, out=out[t])
        for t, state in enumerate(self.back.run(data[::-1])):
            x = out[len(data) - 1 - t]
            x += self.output[:, w:] @ state
            x -= x.max(axis=0)
            np.exp(x, out=x)
            x /= x.sum(axis=0)
        return out


def train(data: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 9) -> Network:
    """A network for labelled stretches (stretch by time), by Adam steps on random batches."""
    rng = np.random.default_rng(seed)

    def start(rows: int, columns: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (rows, columns)).astype(np.float32)

    layers = [Layer(start(3 * WIDTH, 256, 0.5), start(3 * WIDTH, WIDTH, 0.3)) for _ in range(2)]
    network = Network(languages, *layers, start(len(languages), 2 * WIDTH, 0.3))
    means = [[np.zeros_like(x) for x in network.weights] for _ in range(2)]
    groups = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, STEPS + 1):
        # Languages come equally often, however many documents each has.
        some = np.array([rng.choice(groups[k]) for k in rng.integers(len(groups), size=BATCH)])
        batch, truth = data[some].T, labels[some]
        traces: list[list] = [[], []]
        ahead, back = list(network.ahead.run(batch, traces[0])), list(network.back.run(batch[::-1], traces[1]))
        states = np.concatenate([np.array(ahead), np.array(back)[::-1]], axis=1)
        x = network.output @ states
        x = np.exp(x - x.max(axis=1, keepdims=True))
        x /= x.sum(axis=1, keepdims=True)
        x[:, truth, np.arange(BATCH)] -= 1
        x /= len(x) * BATCH
        slopes = network.output.T @ x
        found = [
            *network.ahead.gradients(traces[0], list(slopes[:, :WIDTH])),
            *network.back.gradients(traces[1], list(slopes[::-1, WIDTH:])),
            np.einsum("tib,tjb->ij", x, states),
        ]
        for weight, slope, first, second in zip(network.weights, found, *means, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            weight -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return network


def labeller(network: Network) -> Callable[[pa.Array], dict]:
    """The function from texts to their most probable language and its mean probability."""
    names = np.array(network.languages, object)

    def find(texts: pa.Array) -> dict:
        found = []
        for part in text_slices(texts, size=SLICE):
            sizes = np.diff(part.offsets)
            n = -(-sizes // STRETCH)
            text = np.repeat(np.arange(len(part)), n)
            begin = part.offsets[:-1][text] + STRETCH * (np.arange(len(text)) - (np.cumsum(n) - n)[text])
            total = np.zeros((len(part), len(names)))
            for some in np.array_split(np.arange(len(text)), max(1, len(text) * STRETCH // SLICE)):
                at = begin[some] + np.arange(STRETCH)[:, None]
                inside = at < part.offsets[1:][text[some]]
                x = network.probabilities(np.where(inside, part.data[np.minimum(at, len(part.data) - 1)], 0) if len(some) else np.zeros((1, 0), np.uint8))
                np.add.at(total, text[some], np.einsum("tkb,tb->bk", x, inside.astype(np.float32)) if len(some) else 0)
            total /= np.maximum(sizes, 1)[:, None]
            best = total.argmax(axis=1)
            found.append({"lang_pred": names[best], "score": total[np.arange(len(part)), best].clip(0, 1)})
        return joined(found)

    return find


def take_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spaced stretches of every text, with its language."""
    for batch in batches:
        out: dict[str, list] = {"lang": [], "bytes": []}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data = text.encode()
            for at in np.linspace(0, max(0, len(data) - STRETCH), STRETCHES).astype(int):
                out["lang"].append(lang)
                out["bytes"].append(data[at : at + STRETCH].ljust(STRETCH, b"\0"))
        yield pa.RecordBatch.from_pydict(out, pa.schema([("lang", pa.string()), ("bytes", pa.binary())]))


def learn_languages(docs: DataFrame, documents: int = DOCUMENTS) -> Network | None:
    """A network trained on at most ``documents`` documents of each value of ``lang``; None without any."""
    known = docs.where("doc_id is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    # The first by hash of each group, then the first of these: a language of any size is ranked by many tasks.
    chosen = known.select("doc_id", "lang", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(GROUPS)).alias("_group"))
    for keys in (["lang", "_group"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= documents)
    chosen = chosen.select(F.col("doc_id").alias("_chosen")).distinct()
    texts = known.join(F.broadcast(chosen), F.col("doc_id") == F.col("_chosen")).select("lang", "text")
    rows = texts.mapInArrow(take_stretches, "lang string, bytes binary").toArrow()
    if not len(rows):
        return None
    languages, labels = np.unique(np.array(rows["lang"].to_pylist()), return_inverse=True)
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, STRETCH)
    order = np.lexsort([*data.T[::-1], labels])  # the same network whatever the order of rows
    return train(data[order], labels[order], languages.tolist())


def predict_language(docs: DataFrame, known: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each text's language and its probability beside ``row``, the document's own columns.

    ``known`` has ``doc_id``, ``text`` and ``lang``: documents to learn from.
    Null texts and texts without a letter are of language ``und`` with score 0,
    and so is every text if nothing is known.  Repeated rows are labelled alike.
    """
    network = learn_languages(known)
    if network is None:
        return docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = max(docs.columns, key=len) + "_"  # no column has this name
    ready = docs.withColumn(lettered, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = with_results(ready, lambda: labeller(network), "lang_pred string, score double", [*(keep or docs.columns), lettered])
    known_text = F.col("row")[lettered]
    return found.select(
        F.col("row").dropFields(lettered).alias("row"),
        F.when(known_text, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known_text, F.col("score")).otherwise(0.0).alias("score"),
    )

"""Byte-level BPE encoding and decoding with a given vocabulary of ranked byte strings.

Each piece of text becomes a row of bytes.  A segment tree over the row's
positions holds, in every node, the lowest rank of a pair of neighbours below
and its leftmost place.  The root names the next merge; a merge changes three
leaves (the pair's own, the one it swallows and its left neighbour's) and the
nodes above them.  Many pieces are worked on side by side, one row each.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import ship_package
from fleetpulse.llm.tasks import KeyIndex, spread, with_results
from fleetpulse.llm.token_chunks import PieceEncoder
from fleetpulse.llm.words import mix

# How byte-level BPE vocabularies split a text before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
NO_PAIR = np.int64(1) << 62
CELLS = 1 << 19
# Tokens decoded at a time, which bounds the memory that decoding takes.
TOKENS = 1 << 18


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))


class BytePairs:
    """A vocabulary: byte strings by rank, the rank being the token's id."""

    def __init__(self, lines: Iterable[bytes]) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}
        self.single = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                a, b = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if a is not None and b is not None:
                    pairs[a, b] = rank
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        self.pairs = KeyIndex(pair_keys(left, right))
        self.merged = np.array([*pairs.values(), NO_PAIR], np.int64)
        self.split = regex.compile(PATTERN)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)

    def merge_rows(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each row of bytes, one behind the other, and their number; the width is a power of two."""
        n, width = rows.shape
        bits = width.bit_length() - 1
        stride = width + 2
        # Ids with an empty place before and behind each row; neighbours as places.
        ids = np.full((n, stride), -1, np.int64)
        inside = np.arange(width) < lengths[:, None]
        ids[:, 1:-1] = np.where(inside, self.single[rows], -1)
        ids = ids.ravel()
        after = np.tile(np.arange(1, stride + 1), n).reshape(n, stride).ravel()
        before = np.tile(np.arange(-1, stride - 1), n)

        def leaf(row: np.ndarray, place: np.ndarray) -> np.ndarray:
            """What the tree holds for the pair that begins at a place: rank, then place."""
            left = ids[row * stride + place]
            right = ids[row * stride + np.minimum(after[row * stride + place], stride - 1)]
            rank = self.merged[self.pairs.find(pair_keys(left, right))]
            return np.where((left < 0) | (right < 0) | (rank == NO_PAIR), NO_PAIR, rank << bits | place - 1)

        tree = np.full((n, 2 * width), NO_PAIR)
        row = np.arange(n)
        tree[:, width:] = leaf(np.repeat(row, width), np.tile(np.arange(1, width + 1), n)).reshape(n, width)
        for level in range(bits - 1, -1, -1):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        tree = tree.ravel()
        while (row := row[tree[row * 2 * width + 1] != NO_PAIR]).size:
            best = tree[row * 2 * width + 1]
            here, base = (best & (width - 1)) + 1, row * stride
            gone = after[base + here]
            follow, left = after[base + gone], before[base + here]
            ids[base + here], ids[base + gone] = best >> bits, -1
            after[base + here], before[base + follow] = follow, here
            places = np.stack([here, gone, np.maximum(left, 1)])
            rows_of = np.broadcast_to(row, places.shape)
            node = width + places - 1
            at = rows_of * 2 * width
            tree[at + node] = leaf(rows_of.ravel(), places.ravel()).reshape(places.shape)
            for _ in range(bits):
                node = node >> 1
                tree[at + node] = np.minimum(tree[at + 2 * node], tree[at + 2 * node + 1])
        ids = ids.reshape(n, stride)
        return ids[ids >= 0], (ids >= 0).sum(axis=1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each piece, one behind the other, and their number."""
        whole = np.fromiter((self.ranks.get(x, -1) for x in pieces), np.int64, len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        begin = np.cumsum(lengths) - lengths
        counts = np.ones(len(pieces), np.int64)
        order, found = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
        bits = np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for b in np.unique(bits[whole < 0]):
            which = np.flatnonzero((whole < 0) & (bits == b))
            for some in np.array_split(which, -(-len(which) // max(1, CELLS >> b))):
                rows = np.zeros((len(some), 1 << b), np.uint8)
                rows[np.arange(1 << b) < lengths[some, None]] = spread(data, begin[some], lengths[some])
                ids, counts[some] = self.merge_rows(rows, lengths[some])
                order.append(some)
                found.append(ids)
        order, found = np.concatenate(order), np.concatenate(found)
        start = np.zeros(len(pieces), np.int64)
        start[order] = np.cumsum(counts[order]) - counts[order]
        return spread(found, start, counts), counts

    def encode(self, texts: list[str]) -> np.ndarray:
        """Token ids of all texts, one behind the other.

        Each match of the splitting pattern is encoded on its own.
        """
        matches = list(chain.from_iterable(map(self.split.findall, texts)))
        place = {x: i for i, x in enumerate(dict.fromkeys(matches))}
        ids, counts = self.encode_pieces([x.encode() for x in place])
        which = np.fromiter(map(place.__getitem__, matches), np.int64, len(matches))
        return spread(ids, (np.cumsum(counts) - counts)[which], counts[which])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        ends = ids.offsets.to_numpy()
        edges = np.unique([0, *np.searchsorted(ends, np.arange(ends[0], ends[-1], TOKENS)), len(ids)]).tolist()
        found = [self.decode_slice(ids.slice(a, b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    def decode_slice(self, ids: pa.ListArray) -> pa.Array:
        ends = ids.offsets.to_numpy()
        tokens = ids.values.to_numpy()[ends[0] : ends[-1]]
        lengths = self.lengths[tokens]
        data = spread(self.bytes, self.starts[tokens], lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[ends - ends[0]]
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


@lru_cache(2)
def vocabulary(name: str) -> BytePairs:
    """The vocabulary of a file that the session has sent to every worker, made once a process."""
    with open(SparkFiles.get(name), "rb") as lines:
        return BytePairs(lines)


def piece_encoder() -> PieceEncoder:
    ranked = vocabulary(VOCABULARY)
    return PieceEncoder(ranked.encode, ranked.lengths)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Token ids of every text: ``ids`` beside ``row``, the document's own columns.

    ``tokenizer_dir`` (by default the folder that the environment variable
    TOKENIZER_DIR names) holds the vocabulary.  Special tokens have no meaning
    in a text.  Null and empty texts have no ids; equal rows have equal ids.
    """
    send_file(docs, tokenizer_dir, VOCABULARY)
    return with_results(docs, lambda: lambda texts, f=piece_encoder(): {"ids": f(texts)}, "ids array<int>", keep)


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for; null ids count as none."""
    send_file(encoded, tokenizer_dir, VOCABULARY)
    ready = encoded.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    found = with_results(ready, lambda: lambda ids: {"decoded": vocabulary(VOCABULARY).decode(ids)}, "decoded binary", text="ids")
    return found.select("row.*", "decoded")


def send_file(df: DataFrame, tokenizer_dir: str | None, name: str) -> None:
    """Make a tokenizer's file available to every worker."""
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))

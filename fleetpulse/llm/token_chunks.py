"""Encoding texts piece by piece, each distinct piece once a task.

The splitting pattern of byte-level BPE never joins a space that precedes a
visible character with what stands before it, so a text may be cut there and
its pieces encoded apart.  Texts repeat most of their pieces, which are looked
up by hash.  For the same reason new pieces may be strung together and encoded
in one go; the bytes that each token stands for tell where a piece ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fleetpulse.llm.tasks import KeyIndex, spread
from fleetpulse.llm.words import text_slices

# Bytes that begin a visible character.  The left-out lead bytes also begin Unicode's spaces.
VISIBLE = np.zeros(256, bool)
VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
MOST_PIECES = 1 << 21
# New pieces that are strung together at most.
STRING = 1 << 12


class PieceEncoder:
    """Turns texts into token ids with a function that encodes a list of strings.

    The function returns all ids, one string's behind the other's; ``widths``
    has the number of bytes that each id stands for.
    """

    def __init__(self, encode: Callable[[list[str]], np.ndarray], widths: np.ndarray) -> None:
        self.encode, self.widths = encode, widths
        self.forget()

    def forget(self) -> None:
        self.known = KeyIndex()
        self.ids, self.lengths, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, joint: np.ndarray, keys: np.ndarray) -> None:
        """Encode new pieces; those that aren't ``joint`` can't follow another one in a string."""
        order = np.argsort(joint, kind="stable")
        whole, ends = spread(data, starts[order], lengths[order]).tobytes(), np.cumsum(lengths[order])
        cut = ~joint[order]
        cut[::STRING] = True
        edges = [*(ends - lengths[order])[cut].tolist(), len(whole)]
        ids = self.encode([whole[a:b].decode() for a, b in zip(edges[:-1], edges[1:], strict=True)])
        tokens = np.diff(np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right"), prepend=0)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.lengths = np.concatenate([self.lengths, tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.known.add(keys[order])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        found = []
        for part in text_slices(texts):
            data = part.data
            joint = np.zeros(len(data) + 1, bool)
            if len(data):
                joint[:-2] = (data[:-1] == 32) & VISIBLE[data[1:]]
                joint[part.offsets[1:] - 1] = False  # what follows a text's last byte is another text
            cut = joint.copy()
            cut[part.offsets] = True
            edges = np.flatnonzero(cut)
            starts, ends = edges[:-1], edges[1:]
            keys = part.hashes(starts, ends)
            if len(self.known) > MOST_PIECES:
                self.forget()
            at = self.known.find(keys)
            missing = np.flatnonzero(at < 0)
            if missing.size:
                new, first = np.unique(keys[missing], return_index=True)
                first = missing[first]
                self.learn(data, starts[first], ends[first] - starts[first], joint[starts[first]], new)
                at = self.known.find(keys)
            lengths = self.lengths[at]
            tokens = spread(self.ids, self.starts[at], lengths)
            total = np.concatenate([[0], np.cumsum(lengths)])
            offsets = total[np.searchsorted(edges, part.offsets)]
            found.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32())))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

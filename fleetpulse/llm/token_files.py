"""Token ids in ORC files: written in the order of document ids, found again by id.

ORC stores integers in runs, keeps the least and largest ``doc_id`` of every
stripe and row group, and here a Bloom filter on them.  A reader that asks for
some documents skips all else, and stripes can be read side by side.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.byte_pairs import send_file
from fleetpulse.llm.token_chunks import PieceEncoder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
# Documents that a task encodes at a time.
TOGETHER = 500


@lru_cache(2)
def piece_encoder(name: str) -> PieceEncoder:
    """An encoder for a tokenizer file that the session has sent to every worker, made once a process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True

    # The vocabulary writes each byte as one character.
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(texts: list[str]) -> np.ndarray:
        return np.concatenate([np.array(x.ids, np.int32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    return PieceEncoder(encode, widths)


def return_memory() -> None:
    """Give freed memory back to the system, as Spark keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def with_end(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Every list with one more id at its end."""
    ends = ids.offsets.to_numpy().astype(np.int64)
    values = np.insert(ids.values.to_numpy()[ends[0] : ends[-1]], ends[1:] - ends[0], end_id)
    return pa.ListArray.from_arrays(pa.array(ends - ends[0] + np.arange(len(ends)), pa.int32()), pa.array(values, pa.int32()))


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = END_ID) -> None:
    """Encode all texts and write their ids to ORC files under ``path``, in ascending order of ``doc_id``.

    Each row has ``doc_id``, ``n_tokens``, ``ids`` and where its ids begin:
    ``place`` ids after the first one of file ``part``.  ``end_id`` closes every
    document, so a null or empty text has one id.  Rows that share a ``doc_id``
    follow each other in the order of their texts; a null ``doc_id`` comes first.
    """
    send_file(docs, tokenizer_dir, VOCABULARY)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, part, place = piece_encoder(VOCABULARY), TaskContext.get().partitionId(), 0
        for batch in (x.slice(i, TOGETHER) for x in batches for i in range(0, len(x), TOGETHER)):
            ids = with_end(find(batch.column(1)), end_id)
            lengths = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            starts = place + np.cumsum(lengths) - lengths
            place += int(lengths.sum())
            columns = [batch.column(0), pa.array(np.full(len(lengths), part, np.int32)), pa.array(starts), pa.array(lengths), ids]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "place", "n_tokens", "ids"])
        return_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encode, f"doc_id {kind}, part int, place long, n_tokens long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.compress", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    rows = spark.read.orc(path)
    # One row for each file, whatever the number of documents.
    parts = sorted(rows.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.concatenate([[0], np.cumsum([x[1] for x in parts])]).tolist()
    starts = spark.createDataFrame([(x[0], n) for x, n in zip(parts, before, strict=False)], "part int, before long")
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")

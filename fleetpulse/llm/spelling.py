"""Words that differ by one letter, found by joining pairs of trie nodes.

All words form a trie, and so do all words read backwards.  Each node stands for
one beginning or one ending, and has a number.  A pair (beginning, ending) that
leaves out one letter is thus two whole numbers.  Two words that have such a pair
in common differ in that letter alone; a word whose beginning and ending meet in
such a pair is the shorter neighbour of the other.  No pair is shared by more
words than there are letters, so no group grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import ship_package, stage

PART_BITS = 40
WHOLE, GAP, LATER_GAP = 0, 1, 2


def shared_length(a: str, b: str) -> int:
    """The number of letters with which both words begin."""
    if a == b[: len(a)]:
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def trie_paths(words: list[str], first: int, word: str = "", path: list[int] | None = None) -> Iterator[list[int]]:
    """The nodes from the root to each of the sorted ``words``; new nodes are numbered from ``first`` on.

    ``word`` and ``path`` are the word before the first one and its nodes.
    """
    path = path or [0]
    for new in words:
        shared = shared_length(word, new)
        path = path[: shared + 1] + list(range(first, first + len(new) - shared))
        first += len(new) - shared
        word = new
        yield path


def with_nodes(words: DataFrame, word: str) -> DataFrame:
    """``words``, whose ``word`` is distinct and not null, with ``nodes`` (one for each beginning) and ``place``.

    ``place`` grows with the word in code-point order.  The sorted words are cut
    into ranges that are numbered side by side.  A beginning that reaches into
    two ranges is one of the first word of a range; those words have a trie of
    their own, whose numbers all ranges share.
    """
    spark = words.sparkSession
    ship_package(spark)
    parts = stage(words.repartitionByRange(word).withColumn("_part", F.spark_partition_id()), "word-ranges")
    # One word for each range.
    borders = parts.groupBy("_part").agg(F.min(word).alias("first")).orderBy("_part").collect()
    paths = trie_paths([x.first for x in borders], 1)
    known = {x._part: (x.first, path) for x, path in zip(borders, paths, strict=True)}
    following = {x._part: known[y._part] for x, y in zip(borders[:-1], borders[1:], strict=True)}

    def number(table: pa.Table) -> pa.Table:
        table = table.sort_by(word)
        part = table["_part"][0].as_py()
        after, after_path = following.get(part, ("", [0]))
        ends, nodes = [0], []
        values = table[word].to_pylist()
        for text, path in zip(values, trie_paths(values, part + 1 << PART_BITS, *known[part]), strict=True):
            shared = shared_length(text, after) + 1
            nodes += after_path[:shared] + path[shared:]
            ends.append(len(nodes))
        places = pa.array((part << PART_BITS) + np.arange(len(values)))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes, pa.int64()))
        return table.drop(["_part"]).append_column("place", places).append_column("nodes", lists)

    form = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return parts.groupBy("_part").applyInArrow(number, f"{form}, place long, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """For each distinct ``word``, with its count ``n``: how many words are one letter off, and the most frequent one.

    One letter off means that exactly one letter was inserted, deleted or
    replaced.  Returns ``place``, ``word``, ``n``, ``n_near`` and ``best`` (its
    ``n`` and ``place``; of equally frequent ones the first in code-point order),
    null for a word with no neighbour.  A null ``word`` is left out.
    """
    distinct = words.where(F.col("word").isNotNull()).select("word", "n")
    forward = stage(with_nodes(distinct, "word"), "beginnings")
    backward = with_nodes(distinct.select(F.reverse("word").alias("drow")), "drow").select(
        F.reverse("drow").alias("word"), F.col("nodes").alias("endings")
    )
    both = forward.join(backward, "word")
    size = F.size("nodes") - 1

    def pair(i, skipped, kind):
        """Beginning of ``i`` letters and the ending behind it, with or without the letter between them."""
        return F.struct(
            F.get("nodes", i).alias("beginning"), F.get("endings", size - i - int(skipped)).alias("ending"), kind.cast("byte").alias("kind")
        )

    # Taking out any letter of a run like "ee" gives the same word, so only the first one counts as a deletion.
    letters = F.split("word", "")

    def gap(i):
        repeats = (i > 0) & (F.get(letters, i) == F.get(letters, i - 1))
        return pair(i, True, F.when(repeats, LATER_GAP).otherwise(GAP))

    gaps = F.transform(F.sequence(F.lit(0), size - 1), gap)
    wholes = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, False, F.lit(WHOLE)))
    pairs = both.where(size > 0).select("place", "n", F.explode(F.concat(gaps, wholes)).alias("pair")).select("pair.*", "n", "place")

    groups = pairs.groupBy("beginning", "ending").agg(F.collect_list(F.struct("n", (-F.col("place")).alias("back"), "kind")).alias("words"))

    def others(x):
        """Words of the group that are one letter off from ``x``."""
        return F.filter("words", lambda y: (y["back"] != x["back"]) & ((x["kind"] + y["kind"] == GAP) | ((x["kind"] > 0) & (y["kind"] > 0))))

    def summary(x):
        near = others(x)
        return F.struct((-x["back"]).alias("place"), F.size(near).alias("near"), F.array_max(near).alias("best"))

    found = groups.where(F.size("words") > 1).select(F.explode(F.transform("words", summary)).alias("x")).select("x.*").where("near > 0")
    near = found.groupBy("place").agg(F.sum("near").alias("n_near"), F.max(F.struct("best.n", "best.back")).alias("best"))
    return forward.select("place", "word", "n").join(near, "place", "left").select(
        "place",
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best").isNotNull(), F.struct(F.col("best.n").alias("n"), (-F.col("best.back")).alias("place"))).alias("best"),
    )


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Group the spellings of a word around its most frequent one.

    ``words`` has distinct ``word`` and its count ``n``.  A word's ``form`` is the
    most frequent word one letter off (:func:`near_words`), if it is at least
    ``ratio`` times as frequent, else null.  ``root`` is where the forms of forms
    end, the word itself if it has none.  Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near``, ``form_n``.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms might lead in a circle")
    near = stage(near_words(words), "near-words")
    follows = F.col("best.n") >= F.col("n") * ratio
    links = near.where(follows).select("place", F.col("best.place").alias("form"))
    # Counts grow by the ratio with each step, so the longest way is known; each round doubles the steps taken.
    most = near.agg(F.max("n")).first()[0] or 1
    steps, taken, roots = int(np.log(most) / np.log(ratio)) + 1, 1, links.withColumnRenamed("form", "root")
    while taken < steps:
        onward = roots.select(F.col("place").alias("root"), F.col("root").alias("onward"))
        roots = stage(roots.join(onward, "root", "left").select("place", F.coalesce("onward", "root").alias("root")), "word-roots")
        taken *= 2
    names = near.select("place", "word")
    named = (
        links.join(roots, "place")
        .join(names.select(F.col("place").alias("form"), F.col("word").alias("_form")), "form")
        .join(names.select(F.col("place").alias("root"), F.col("word").alias("_root")), "root")
        .select("place", "_form", "_root")
    )
    return near.join(named, "place", "left").select(
        "word",
        F.col("_form").alias("form"),
        F.coalesce("_root", "word").alias("root"),
        "n",
        "n_near",
        F.when(follows, F.col("best.n")).alias("form_n"),
    )

"""Near-duplicate documents by an exact Jaccard join over word n-grams, with prefix trees.

Every document is a set of word shingles.  Most have many shingles that no other
document has, too many for a similar one to exist.  A sketch of repeated shingles
finds these documents, and they are compared with nothing.  It may take a shingle
for repeated that isn't, but never the other way round, so no link is lost.

The shingles of the others stand in one global order, rare ones first.  Two sets
that are similar enough share an element among the first few of each, so documents
are gathered by those elements.  Within a gathered group the sets
stand in a prefix tree, whose branches hold what sets that begin alike have in
common: one pass over the branches counts the overlap of a probe with all sets
at once.  Documents already known to belong together
are not compared again, so a group of thousands of copies costs about as much
as its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import stage
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.passages import KeySketch
from fleetpulse.llm.tasks import Bitmap, joined, summed, with_results
from fleetpulse.llm.words import distinct, lists, mix, text_slices, words_of

SHINGLE_WORDS = 4
PERCENT = 85
BUCKETS = 1 << 22
# Steps in which a shingle's frequency counts for the global order; the mean is at a quarter of them.
STEPS = 1 << 10
# A set shows this share of its elements beyond the one that similar sets must have in
# common there; they then have as many more in common.
SPARE = 1 / 20
# Eighths of all shingles that the sketch counts: more than similar sets may differ in.
COUNTED = 3
# Elements of sets that one group may bring into a task; larger groups are dealt over several.
GROUP_ELEMENTS = 1 << 20


@dataclass
class SetRules:
    """How texts become ordered sets, and when two sets are alike."""

    size: int = SHINGLE_WORDS
    percent: int = PERCENT

    def least(self, n: int, m: np.ndarray) -> np.ndarray:
        """The overlap that a set of ``n`` elements and sets of ``m`` need."""
        return -(-self.percent * (n + m) // (100 + self.percent))


def only_where(chosen: np.ndarray, texts: pa.Array) -> pa.Array:
    """The chosen texts at their places, and null for the others."""
    return texts.take(pa.array(np.arange(len(texts)), mask=~chosen))


def chosen_texts(rows: pa.StructArray, only: Bitmap) -> pa.Array:
    """The field ``text`` of the rows whose ``key`` is in ``only``, and null for the others."""
    return only_where(only.has(np.asarray(rows.field("key"))), rows.field("text"))


def first_in_text(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks one of each (text, value) pair."""
    mixed = values ^ mix(text.astype(np.uint64))
    order = np.argsort(mixed)
    again = (mixed[order[1:]] == mixed[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    out = np.ones(len(text), bool)
    out[order[1:][again]] = False
    return out


def counted(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(61) < COUNTED


def counted_shingles(size: int, only: Bitmap) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
    """The function from a batch to the shingles that the sketch counts."""

    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in text_slices(chosen_texts(batch.to_struct_array(), only), lower=True):
            shingles, text = words_of(part).shingles(size)
            own = counted(shingles)
            shingles, text = shingles[own], text[own]
            yield shingles[first_in_text(text, shingles)]

    return find


def described_sets(rules: SetRules, sketch: KeySketch) -> Callable[[pa.Array], dict]:
    """The function from texts to their sets' size, two sums that equal sets share, and the text if a similar set may exist."""

    def find(texts: pa.Array) -> dict:
        found = []
        for part in text_slices(texts, lower=True):
            shingles, text = words_of(part).shingles(rules.size)
            new = first_in_text(text, shingles)
            shingles, text = shingles[new], text[new]
            n = np.bincount(text, minlength=len(part))
            ends = np.cumsum(n)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(shingles, dtype=np.uint64)])
            squares = np.concatenate([[np.uint64(0)], np.cumsum(shingles * (shingles ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
            own = counted(shingles)
            alone = np.bincount(text[own][~sketch.may_repeat(shingles[own])], minlength=len(part))
            # A similar set has at least ``percent`` percent of this one's elements.
            near = 100 * (n - alone) >= rules.percent * n
            found.append(
                {
                    "n": n.astype(np.int64),
                    "sum": (sums[ends] - sums[ends - n]).view(np.int64),
                    "squares": (squares[ends] - squares[ends - n]).view(np.int64),
                    "text": only_where(near, texts.slice(part.first, len(part))),
                }
            )
        return joined(found)

    return find


def count_shingles(size: int, only: Bitmap) -> Callable[[Iterable[pa.RecordBatch]], np.ndarray]:
    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros(BUCKETS)
        for batch in batches:
            for part in text_slices(chosen_texts(batch.to_struct_array(), only), lower=True):
                found, _ = words_of(part).shingles(size)
                np.add.at(out, (found % np.uint64(BUCKETS)).astype(np.int64), 1)
        return out

    return count


def ordered_sets(rules: SetRules, level: np.ndarray, only: Bitmap, whole: bool) -> Callable[[pa.Array], dict]:
    """The function from texts to the size and the elements of the sets of the documents in ``only``.

    Elements are the first ones that two similar sets can't all differ in or the ``whole`` set.
    """

    def find(rows: pa.StructArray) -> dict:
        found = []
        for part in text_slices(chosen_texts(rows, only), lower=True):
            shingles, text = words_of(part).shingles(rules.size)
            often = level[(shingles % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
            text, key = distinct(text, often << np.uint64(53) | shingles >> np.uint64(11))
            n = np.bincount(text, minlength=len(part))
            if not whole:
                ends = np.cumsum(n)
                shown = n + (-rules.percent * n // 100) + 1 + (n * SPARE).astype(np.int64)
                first = np.arange(len(text)) - (ends - n)[text] < shown[text]
                text, key = text[first], key[first]
            found.append({"n": n.astype(np.int64), "elements": lists(text, key, len(part))})
        return joined(found)

    return find


class PrefixTree:
    """Ordered sets, none empty, in a tree whose branches are shared beginnings.

    The sets stand in the order of their elements, so that those on a branch are neighbours.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        branches, starts, ends = [], [], []
        todo = [(0, len(order), 0)]
        while todo:
            lo, hi, depth = todo.pop()
            first, last = sets[order[lo]], sets[order[hi - 1]]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:n] != last[depth:n])
            end = depth + int(differ[0]) if differ.size else n
            if end > depth:
                branches.append(first[depth:end])
                starts.append(lo)
                ends.append(hi)
            at = lo
            while at < hi and len(sets[order[at]]) == end:
                at += 1
            while at < hi:
                # Sets that go on with the same element share a branch.
                element, to = sets[order[at]][end], at + 1
                while to < hi and sets[order[to]][end] == element:
                    to += 1
                todo.append((at, to, end))
                at = to
        self.order, self.sizes = np.array(order), np.array([len(sets[i]) for i in order])
        self.starts, self.ends = np.array(starts), np.array(ends)
        self.values, self.elements = np.unique(np.concatenate(branches), return_inverse=True)
        self.begin = np.cumsum([0, *map(len, branches[:-1])])
        self.held = np.zeros(len(self.values), np.int32)

    def similar(self, probe: int, rules: SetRules) -> list[int]:
        """Sets alike to the given one, itself included."""
        own = np.searchsorted(self.values, self.sets[probe])
        self.held[own] = 1
        common = np.add.reduceat(self.held[self.elements], self.begin)
        self.held[own] = 0
        # What a branch has in common with the probe counts for all sets from its start to its end.
        n = len(self.order) + 1
        overlap = np.cumsum(np.bincount(self.starts, common, n) - np.bincount(self.ends, common, n))[:-1]
        return self.order[overlap >= rules.least(len(own), self.sizes)].tolist()


def group_links(sets: list[np.ndarray], together: list[bool], rules: SetRules) -> list[int]:
    """For each set, the first one of its group that it is tied to, by links or by being ``together``."""
    parent = list(range(len(sets)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = [1] * len(sets)

    def tie(i: int, j: int) -> None:
        a, b = sorted((top(i), top(j)))
        if a != b:
            parent[b] = a
            sizes[a] += sizes[b]

    known = [i for i, x in enumerate(together) if x]
    for i in known[1:]:
        tie(known[0], i)
    # A link between two groups shows from either side, so the largest one needs no probes of its own.
    tree, left, before = PrefixTree(sets), list(range(len(sets))), None
    while left != before:
        before, left = left, []
        largest = max(map(top, range(len(sets))), key=sizes.__getitem__)
        for i in before:
            if top(i) == top(largest):
                left.append(i)
                continue
            for j in tree.similar(i, rules):
                tie(i, j)
            if sizes[top(i)] > sizes[top(largest)]:
                largest = top(i)
    return [top(i) for i in range(len(sets))]


def link_groups(rules: SetRules) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within groups: rows (hub, part, other, doc_id, together, elements), each group's rows side by side."""

    def linked(key: tuple, rows: list[tuple]) -> pa.RecordBatch:
        docs = [x[0] for x in rows]
        tops = group_links([x[2] for x in rows], [x[1] for x in rows], rules)
        return pa.RecordBatch.from_pydict({"hub": [key[0]] * len(docs), "a": docs, "b": [docs[i] for i in tops]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            keys = list(zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True))
            docs, together, column = batch.column(3).to_pylist(), batch.column(4).to_pylist(), batch.column(5)
            ends, values = column.offsets.to_numpy(), column.values.to_numpy()
            for i, k in enumerate(keys):
                if k != key:
                    if len(rows) > 1:
                        yield linked(key, rows)
                    key, rows = k, []
                rows.append((docs[i], together[i], values[ends[i] : ends[i + 1]].copy()))
        if len(rows) > 1:
            yield linked(key, rows)

    return run


def split_by_size(members: DataFrame, rules: SetRules) -> DataFrame:
    """Groups (hub, doc_id, n) cut wherever neighbouring sizes differ too much for similar sets.

    Sizes fall into classes, and similar sets into the same or neighbouring
    ones.  A group has few classes however many documents it has.
    """
    members = members.withColumn("class", F.floor(F.log(F.col("n") + 0.0) / float(-np.log(rules.percent / 100 - 1e-9))))
    classes = members.groupBy("hub", "class").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
    by_class = Window.partitionBy("hub").orderBy("class")
    gap = F.coalesce(F.col("class") - F.lag("class").over(by_class), F.lit(9)) > 1
    runs = classes.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(by_class))
    run = Window.partitionBy("hub", "run")
    runs = runs.select("hub", "class", F.min("first").over(run).alias("new_hub"), F.sum("docs").over(run).alias("docs")).where("docs > 1")
    runs = stage(runs.drop("docs"), "ngram-size-runs")
    return members.join(runs, ["hub", "class"]).groupBy(F.col("new_hub").alias("hub"), "doc_id").agg(F.max("n").alias("n"))


def similar_links(docs: DataFrame, rules: SetRules, group_elements: int) -> tuple[DataFrame, DataFrame]:
    """Each document's set size and the first document with an equal set; links between such first documents.

    The columns are ``doc_id``, ``n``, ``first`` (null without a shingle), and ``a``, ``b``.
    """
    texts = docs.select("doc_id", "text")
    # Of equal texts one is counted, as shingles that only copies share tie no different sets.
    marked = texts.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("mark"))
    once = marked.groupBy("mark").agg(F.min("doc_id").alias("doc_id")).select(F.xxhash64("doc_id", "mark").alias("key"))
    rows = marked.select("text", F.xxhash64("doc_id", "mark").alias("key"))
    sketch = docs.sparkSession.sparkContext.broadcast(KeySketch(rows, counted_shingles(rules.size, Bitmap(once, "key"))))
    found = with_results(texts, lambda: described_sets(rules, sketch.value), "n long, sum long, squares long, text string", ["doc_id"])
    sets = stage(found.select("row.doc_id", "n", "sum", "squares", "text"), "ngram-sets")

    # Documents with equal sets: the smallest id stands for all of them.  The small
    # tables that large ones are joined with are written first, so that Spark can
    # split what a very common key brings together.
    same = stage(sets.where("n > 0 and doc_id is not null").groupBy("n", "sum", "squares").agg(F.min("doc_id").alias("first")), "ngram-equal-sets")
    firsts = sets.select("doc_id", "n", "sum", "squares").join(same, ["n", "sum", "squares"], "left").select("doc_id", "n", "first")
    firsts = stage(firsts, "ngram-firsts")
    likely = sets.where("n > 0 and text is not null and doc_id is not null")
    alone = likely.select("doc_id").join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").distinct()
    alone = stage(alone, "ngram-compared")
    packed = likely.select("doc_id", F.struct("text", F.xxhash64("doc_id").alias("key")).alias("_text"))
    compared_ids = Bitmap(alone.select(F.xxhash64("doc_id").alias("key")), "key")
    counts = summed(packed.select("_text.*"), count_shingles(rules.size, compared_ids), BUCKETS)
    level = np.minimum(counts * (STEPS / 4 / max(counts.mean(), 1e-9)), STEPS - 1).astype(np.uint16)

    def sets_of(only: Bitmap, whole: bool) -> DataFrame:
        found = with_results(packed, lambda: ordered_sets(rules, level, only, whole), "n long, elements array<long>", ["doc_id"], "_text")
        return found.where("n > 0").select("row.doc_id", "n", "elements")

    early = stage(sets_of(compared_ids, False).join(alone, "doc_id", "left_semi"), "ngram-early-elements")
    keys = early.select("doc_id", "n", F.explode("elements").alias("key"))

    # All documents that share an early element gather at the smallest of them.
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub != last").select("key", "hub")
    hubs = stage(hubs, "ngram-hubs")
    shared = stage(keys.join(hubs, "key").select("hub", "doc_id", "n"), "ngram-shared")
    # A similar set has at least ``percent`` percent of the size, and so of the spare elements.
    # Rows that share an id but not a text have a size each, and a place in the groups for each.
    enough = shared.groupBy("doc_id", "n").agg(F.count("*").alias("common"))
    enough = enough.where(F.col("common") >= 1 + F.floor((F.col("n") * rules.percent / 100 - 1) * SPARE)).select("doc_id", "n")
    members = stage(shared.join(enough, ["doc_id", "n"]).distinct(), "ngram-groups")
    members = stage(split_by_size(members, rules), "ngram-groups")

    near = members.select(F.xxhash64("doc_id").alias("key"), "doc_id").distinct()
    whole_sets = stage(sets_of(Bitmap(near, "key"), True), "ngram-whole-sets")

    # Groups beyond the size for one task are dealt out; the hub goes to every part.
    sizes = members.groupBy("hub").agg(F.ceil(F.sum("n") / group_elements).cast("int").alias("parts"))
    dealt = members.join(sizes, "hub").select(
        "hub",
        "doc_id",
        "parts",
        F.explode(F.when(F.col("hub") == F.col("doc_id"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.hash("doc_id"), "parts")))).alias("part"),
    )

    def compared(rows: DataFrame) -> DataFrame:
        full = rows.join(whole_sets.select("doc_id", "elements"), "doc_id").select("hub", "part", "other", "doc_id", "together", "elements")
        sorted_rows = full.repartition("hub", "part", "other").sortWithinPartitions("hub", "part", "other", "doc_id")
        return sorted_rows.mapInArrow(link_groups(rules), "hub long, a long, b long")

    first = stage(compared(dealt.select("hub", "part", F.lit(0).alias("other"), "doc_id", F.lit(False).alias("together"))), "ngram-links")
    links = first.select("a", "b")

    # In a dealt-out group, whoever isn't tied to the hub still has to meet the other parts.
    large = dealt.where("parts > 1").select("hub", "doc_id", "part", "parts").where("hub != doc_id")
    tied = first.where("hub = b").select("hub", F.col("a").alias("doc_id"), F.lit(True).alias("together")).distinct()
    large = large.join(tied, ["hub", "doc_id"], "left").fillna(False, ["together"])
    loose = stage(large.where("not together"), "ngram-loose")
    blocks = loose.join(whole_sets.select("doc_id", "n"), "doc_id").groupBy("hub").agg(F.ceil(F.sum("n") / group_elements).cast("int").alias("blocks"))
    large = large.join(blocks, "hub")
    every = large.select("hub", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "doc_id", "together")
    probes = large.where("not together").select(
        "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(F.hash("doc_id"), "blocks").alias("other"), "doc_id", "together"
    )
    links = links.union(compared(every.union(probes).distinct()).select("a", "b"))
    # Rows that share an id but not a text tie their groups together.
    several = firsts.where("first is not null").groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b")
    ties = firsts.join(several.select("doc_id"), "doc_id").where("first is not null").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return firsts, links.union(ties)


def near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, group_elements: int = GROUP_ELEMENTS
) -> DataFrame:
    """For each document its set's size and the smallest document that links lead to.

    ``docs`` has ``doc_id`` (a whole number) and ``text``.  Two documents are
    linked when their sets of ``size``-word shingles, A to Z in lower case, have
    at least ``percent`` percent of their union in common; shorter texts count
    as one shingle.  Returns ``doc_id``, ``n_shingles`` and ``component_id``.
    Null and empty texts have no shingle and are linked with nothing.  Rows that
    share a ``doc_id`` count as one document when links are followed, and each
    has its row in the result; a null ``doc_id`` is linked with nothing.
    """
    firsts, links = similar_links(docs, SetRules(size, percent), group_elements)
    found = connected_components(links)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return firsts.join(found, firsts["first"] == found["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")
    )


def first_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates, with all columns.

    Of repeated rows with one ``doc_id`` one stays; rows without ``doc_id`` all stay.
    """
    found = near_duplicates(docs, size, percent)
    gone = found.where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))

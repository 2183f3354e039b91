import random

import numpy as np
import pyarrow as pa
import pytest
from texts import edited, made_up, shingle_set

from fleetpulse.llm import ngram_join
from fleetpulse.llm.ngram_join import SetRules, described_sets, first_of_each_group, group_links, near_duplicates

SCHEMA = "doc_id long, text string, hub string, n int"


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            sets.setdefault(doc_id, []).append(shingle_set(text, size))
    ids, top = sorted(sets), {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {i: find(i) for i in ids}


def sample(seed):
    rng = random.Random(seed)
    bases = [made_up(rng, n) for n in (300, 200, 120, 60, 40)]
    passage = made_up(rng, 40)
    rows = []
    for base in bases:
        rows += [edited(rng, base, rng.randrange(0, 6)) for _ in range(14)]
    rows += [f"{made_up(rng, rng.randrange(4, 60))} {passage}" for _ in range(30)]
    rows += [made_up(rng, rng.randrange(1, 400)) for _ in range(40)]
    rows += [None, "", " \t\n", "One", "one", "two three", "TWO three", "Ä b", "ä b", bases[0].upper(), passage, passage]
    rng.shuffle(rows)
    return [(3 * i, x, "clash", i) for i, x in enumerate(rows)]


@pytest.mark.parametrize("group_elements", [1 << 20, 1500])
@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_components_match_comparing_all_pairs(spark, size, percent, group_elements):
    rows = sample(size)
    rows += [rows[5], rows[5], (None, rows[7][1], "clash", 0), (rows[5][0], rows[9][1], "clash", 0)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent, group_elements).collect()
    want = brute_force(rows, size, percent)
    assert len(got) == len(rows)
    assert {x.doc_id: x.component_id for x in got if x.doc_id is not None} == want
    assert len(set(want.values())) < len(want)
    sizes = [(i, len(shingle_set(text, size))) for i, text, *_ in rows]
    assert sorted(map(str, sizes)) == sorted(str((x.doc_id, x.n_shingles)) for x in got)


def test_one_id_with_a_short_and_a_long_text(spark):
    rng = random.Random(3)
    short, long = made_up(rng, 100), made_up(rng, 1000)
    rows = [(5, short), (5, long), (7, f"{short} end"), (8, f"{long} end"), (9, made_up(rng, 100))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {x.doc_id: x.component_id for x in got} == {5: 5, 7: 5, 8: 5, 9: 9}


def test_unlike_documents_are_left_out_of_the_comparison(spark, monkeypatch):
    rng = random.Random(6)
    base, passage = made_up(rng, 300), made_up(rng, 20)
    rows = [(i, f"{made_up(rng, 300)} {passage}") for i in range(60)]
    rows += [(60, base), (61, f"{base} end"), (62, rows[0][1]), (63, rows[0][1])]
    compared, write = set(), ngram_join.stage

    def watched(df, name, *more):
        table = write(df, name, *more)
        if "elements" in table.columns:
            compared.update(x.doc_id for x in table.where("size(elements) > 0").collect())
        return table

    monkeypatch.setattr(ngram_join, "stage", watched)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in got} == {i: i for i in range(61)} | {61: 60, 62: 0, 63: 0}
    assert compared == {60, 61}


def test_texts_of_several_slices():
    class NothingRepeats:
        def may_repeat(self, keys):
            return np.zeros(len(keys), bool)

    # Made-up texts, long enough to be read in slices; only the short ones may have a similar text.
    rng = random.Random(8)
    texts = [made_up(rng, 100_000), "", made_up(rng, 100_000), None, made_up(rng, 100_000), ""]
    found = described_sets(SetRules(), NothingRepeats())(pa.array(texts))
    assert found["text"].to_pylist() == [None, "", None, None, None, ""]
    assert [n > 0 for n in found["n"]] == [bool(x) for x in texts]


def test_one_document_of_each_group_stays(spark):
    rows = sample(9)
    docs = spark.createDataFrame([*rows, rows[0], (None, "one", "clash", 1)], SCHEMA)
    left = first_of_each_group(docs)
    assert left.columns == docs.columns
    want = {x for i, x in brute_force(rows, 5, 80).items()}
    assert sorted(x.doc_id for x in left.where("doc_id is not null").collect()) == sorted(want)
    assert left.where("doc_id is null").count() == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).collect() == []
    assert first_of_each_group(docs).collect() == []


def test_work_in_a_group_of_unlike_documents():
    class CountingRules(SetRules):
        asked = 0

        def least(self, n, m):
            self.asked += 1
            return super().least(n, m)

    # Pairs of similar sets; all sets have a part in common that is too small for a link.
    rng = np.random.default_rng(4)
    passage = rng.integers(1 << 40, 1 << 41, 300)
    sets = []
    for _ in range(150):
        own = rng.integers(0, 1 << 40, 140)
        sets += [np.unique(np.concatenate([own[k:], passage])) for k in (0, 3)]
    rules = CountingRules()
    assert group_links(sets, [False] * len(sets), rules) == [i - i % 2 for i in range(len(sets))]
    assert rules.asked < 5 * len(sets)

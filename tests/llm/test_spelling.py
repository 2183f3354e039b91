import random

import pytest

from fleetpulse.llm.spelling import near_words, spelling_variants, trie_paths

SCHEMA = "word string, n long"


def one_letter_off(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts, ratio):
    near = {a: [b for b in counts if one_letter_off(a, b)] for a in counts}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best is not None and counts[best] >= ratio * counts[a] else None
    out = set()
    for a in counts:
        root = a
        while form[root] is not None:
            root = form[root]
        out.add((a, form[a], root, counts[a], len(near[a]), counts.get(form[a])))
    return out


def sample(seed):
    rng = random.Random(seed)
    words = {"".join(rng.choices("abeé", k=rng.randrange(1, 6))) for _ in range(250)}
    words |= {"b" * 40, "b" * 41, "a", "aa", "aaa", "ÿ", "z" * 3000, "z" * 1500 + "y" + "z" * 1499, "z" * 2999}
    return {w: rng.choice([1, 2, 3, 20, 30, 300, 4000]) for w in words}


@pytest.mark.parametrize("seed, parts", [(1, "1"), (2, "7"), (3, "60")])
def test_variants_match_comparing_all_pairs(spark, seed, parts):
    counts = sample(seed)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = spelling_variants(spark.createDataFrame([*counts.items(), (None, 5)], SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(counts)
    assert {tuple(x) for x in got} == brute_force(counts, 10)
    assert any(x.form and x.root != x.form for x in got)


def test_empty_table_and_single_word(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(x) for x in spelling_variants(spark.createDataFrame([("word", 3)], SCHEMA)).collect()] == [("word", None, "word", 3, 0, None)]
    assert [(x.n_near, x.best) for x in near_words(spark.createDataFrame([("", 3)], SCHEMA)).collect()] == [(0, None)]


def test_words_share_the_nodes_of_their_common_beginning():
    assert list(trie_paths(["ab", "abc", "b"], 5)) == [[0, 5, 6], [0, 5, 6, 7], [0, 8]]

import random

from texts import LOWER, WORD, edited, made_up, shingle_set

from fleetpulse.llm.decontamination import clean_documents, contaminated_pairs, documents_with_phrases

SCHEMA = "doc_id long, text string, item_id string"


def tables(seed=1):
    rng = random.Random(seed)
    items = [(i, made_up(rng, n)) for i, n in enumerate([5, 6, 7, 9, 12, 17, 23, 33, 47, 64, 90, 130, 260])]
    items += [(50, "just three words"), (51, None), (52, ""), (53, items[5][1]), (None, items[6][1])]
    docs = [made_up(rng, rng.randrange(1, 500)) for _ in range(60)]
    for item_id, text in items:
        if text and item_id is not None:
            for edits in (0, 0, 1, 2):
                before, after = made_up(rng, rng.randrange(3000)), made_up(rng, rng.randrange(2000))
                docs.append(f"{before} {edited(rng, text.upper(), edits)} \n{after}")
    docs += [None, "", "Just THREE words", "just three words more", items[7][1]]
    return [(i, x, "clash") for i, x in enumerate(docs)], items


def test_pairs_match_exact_containment(spark):
    docs, items = tables()
    got = contaminated_pairs(spark.createDataFrame([*docs, docs[70], (None, docs[70][1], "")], SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    sets = {i: shingle_set(text, 5) for i, text, _ in docs}
    want = {}
    for item_id, text in items:
        wanted = shingle_set(text, 5)
        for i, x in sets.items():
            if item_id is not None and wanted and len(x & wanted) >= 0.8 * len(wanted):
                want[i, item_id] = len(x & wanted) / len(wanted)
    assert {(x.doc_id, x.item_id): x.containment for x in got} == want
    assert len(got) == len(want) > 40


def test_clean_documents_stay(spark):
    docs, items = tables(2)
    docs, items = spark.createDataFrame([*docs, (None, "x", "")], SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    dirty = {x.doc_id for x in contaminated_pairs(docs, items).collect()}
    left = clean_documents(docs, items)
    assert left.columns == docs.columns
    assert {x.doc_id for x in left.collect()} == {x.doc_id for x in docs.collect()} - dirty


def test_empty_tables(spark):
    docs, items = tables(3)
    docs, items = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert contaminated_pairs(docs.limit(0), items).collect() == []
    assert contaminated_pairs(docs, items.limit(0)).collect() == []
    assert clean_documents(docs, items.limit(0)).count() == docs.count()


def test_short_items_are_found_inside_documents(spark):
    rng = random.Random(4)
    items = [(1, "just three words"), (2, "W7"), (3, "w7 W8"), (4, "w1 w2 w3 w4 w5"), (5, None), (6, " "), (7, "just three  words"), (None, "w7")]
    docs = [f"{made_up(rng, 200, 40)} Just three\nwords {made_up(rng, 900, 40)}", made_up(rng, 300, 40), "just three wordsy", "w7", "", None]
    rows = [(i, x, "clash") for i, x in enumerate(docs)] + [(None, "w7", "")]
    found = documents_with_phrases(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    want = set()
    for item_id, item in items:
        wanted = WORD.findall((item or "").translate(LOWER))
        for doc_id, text, _ in rows:
            words = WORD.findall((text or "").translate(LOWER))
            held = any(words[i : i + len(wanted)] == wanted for i in range(len(words)))
            if None not in (item_id, doc_id) and 0 < len(wanted) < 5 and held:
                want.add((doc_id, item_id))
    assert sorted(map(tuple, found.collect())) == sorted(want) and (0, 1) in want
    assert documents_with_phrases(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items[3:4], "item_id long, text string")).collect() == []

"""The stages of the corpus pipeline on made-up documents."""

import random

import corpus_pipeline
from texts import edited, made_up

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def save(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, x, "en", "web", len(x or "")) for i, x in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_what_it_is_for(spark, tmp_path):
    rng = random.Random(3)
    clean = [made_up(rng, rng.randrange(80, 200), 4000) for _ in range(300)]
    toxic = [f"{made_up(rng, 60, 4000)} blorgface snurfwit {made_up(rng, 60, 4000)}" for _ in range(60)]
    item = made_up(rng, 30, 4000)
    extra = {"copy": clean[0], "near": edited(rng, clean[1], 1), "leak": f"{clean[2][:300]} {item}", "short": "too short", "null": None}
    texts = [*clean, *toxic, *extra.values()]
    labels = [(i, 1, int(300 <= i < 360)) for i in range(360)]
    save(spark, str(tmp_path), list(enumerate(texts)), labels, [(1, item)])
    got = {x.doc_id: x for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not set(got) & set(range(300, len(texts)))
    assert len(got) >= 0.9 * len(clean)
    assert all(x.n_tokens == len(x.ids) > 50 for x in got.values())


def test_empty_tables(spark, tmp_path):
    save(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

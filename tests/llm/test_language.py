import random

import numpy as np

from fleetpulse.llm.language import Layer, predict_language

SCHEMA = "doc_id long, text string, lang string, _lettered string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "elt", "ung", "ör"], "cc": ["ñe", "ció", "ado", "ll"]}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    layer = Layer(rng.normal(size=(9, 256)), rng.normal(size=(9, 3)))
    data, wanted = rng.integers(0, 5, (6, 4)), rng.normal(size=(6, 3, 4))
    trace = []
    list(layer.run(data, trace))
    found = layer.gradients(trace, list(wanted))

    def loss():
        return sum((s * w).sum() for s, w in zip(layer.run(data), wanted, strict=True))

    for weights, slopes in zip((layer.of_byte, layer.of_state), found, strict=True):
        for i, j in [(0, 1), (4, 2), (8, 0), (7, 1)]:
            weights[i, j] += 1e-4
            up = loss()
            weights[i, j] -= 2e-4
            slope = (up - loss()) / 2e-4
            weights[i, j] += 1e-4
            assert abs(slope - slopes[i, j]) < 1e-2 * max(1, abs(slope))


def test_held_out_texts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(240):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(rng.randrange(8, 90))]
        rows.append((i, " ".join(words), lang, "clash"))
    odd = [(900, None, "aa", ""), (901, "", None, ""), (902, "12 34 !!", "bb", ""), (903, "katomi " * 20_000, None, ""), rows[0], (None, "schelt ungör", "bb", "")]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA)
    got = predict_language(docs, docs.where("doc_id % 4 != 2 or doc_id is null")).collect()
    assert len(got) == len(rows) + len(odd)
    found = {x.row.doc_id: x for x in got}
    right = [found[i].lang_pred == lang for i, _, lang, _ in rows if i % 4 == 2]
    assert sum(right) >= 0.95 * len(right)
    assert [found[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= x.score <= 1 for x in got)
    assert {x.lang_pred for x in predict_language(docs, docs.limit(0)).collect()} == {"und"}
    assert predict_language(docs.limit(0), docs).collect() == []

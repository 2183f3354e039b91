import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from texts import LOWER, WORD, made_up

from fleetpulse.llm.lattice_score import VOCABULARY, by_length, first_lattice, score_documents, vocabulary_pieces
from fleetpulse.llm.words import text_slices

SCHEMA = "doc_id long, text string, lang string, learn boolean, score string"


def test_forward_pass_sums_over_all_segmentations():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces, begins, weights = vocabulary_pieces(path)
    share = dict(zip(zip(pieces, begins, strict=True), weights / weights.sum(), strict=True))
    words = ["the", "tionheing", "a", "é", "zq", "überlich", "x" * 20]
    part = next(text_slices(pa.array(words)))
    lattice = first_lattice(path)
    starts, lengths, order = by_length(part)
    got = lattice.forward(part, starts, lengths)[0]
    for k, score in zip(order, got, strict=True):
        word = words[k].encode()
        # All ways to cut the word, from the front on.
        total = [share[b"", True]] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            total[end] = sum(total[i] * share.get((word[i:end], False), 0) for i in range(end)) + share.get((word[:end], True), 0)
        assert score == pytest.approx(math.log(total[-1]), rel=1e-4)
    uses = lattice.expected(part, starts, lengths)
    spelled = np.array([len(x) for x in pieces] + [0])
    assert (uses * spelled).sum() == pytest.approx(sum(len(x.encode()) for x in words), rel=1e-3)


def test_a_word_by_itself_is_worked_out_like_many_at_once():
    lattice = first_lattice(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    part = next(text_slices(pa.array(["thequickbrownfoxjumps" * 9, "überlich", "a"])))
    starts, lengths, _ = by_length(part)
    uses = np.zeros(len(lattice.scores))
    got = [lattice.long_word(part, start, length, uses) for start, length in zip(starts, lengths, strict=True)]
    assert got == pytest.approx(lattice.forward(part, starts, lengths)[0].tolist(), rel=1e-5)
    assert np.abs(uses - lattice.expected(part, starts, lengths)).max() < 1e-2


def test_base_score_and_counts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, rng.randrange(1, 200), 900), rng.choice(["en", "de", None]), i % 7 != 2, "clash") for i in range(300)]
    rows += [(900, None, "en", True, ""), (901, "", None, False, ""), (902, "Neverseen ÄÖ the w1", "xx", False, ""), (903, "y" * 30_000, "en", None, ""), rows[2], (None, "w1", "en", False, "")]
    got = score_documents(spark.createDataFrame(rows, SCHEMA), "learn").collect()
    assert len(got) == len(rows)
    texts = {i: WORD.findall((x or "").translate(LOWER)) for i, x, *_ in rows}
    counts, ends = Counter(), 0
    for i, _, _, learn, _ in rows:
        if learn:
            counts.update(texts[i])
            ends += 1
    n, v = sum(counts.values()) + ends, len(counts) + 1
    for x in got:
        c = [*(counts[w] for w in texts[x.doc_id]), ends]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(c), sum(k > 0 for k in c), n)
        assert x.base_score == pytest.approx(sum(math.log10((k + 1) / (n + v + 1)) for k in c))
        assert x.score < 0 and math.isfinite(x.score)


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words", "en", False, "")], SCHEMA)
    found = score_documents(docs, "learn").collect()[0]
    assert (found.n_known, found.train_tokens) == (0, 0) and found.score < 0
    assert score_documents(docs.limit(0), "learn").collect() == []


def test_long_unseen_words_score_by_their_length(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, 100, 900), "en", True, "") for i in range(40)]
    rows += [(100 + n, "".join(rng.choices("qxzjkvw", k=1000 * n)), "en", False, "") for n in (1, 2, 4)]
    score = {x.doc_id: x.score for x in score_documents(spark.createDataFrame(rows, SCHEMA), "learn").collect()}
    assert score[101] < -1000
    assert score[102] / score[101] == pytest.approx(2, rel=0.1)
    assert score[104] / score[101] == pytest.approx(4, rel=0.1)


def test_all_lower_case_pieces_are_used():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    words = {model.id_to_piece(i).removeprefix("▁") for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    pieces = set(vocabulary_pieces(path)[0])
    assert {x.encode() for x in words if "▁" not in x and x == x.translate(LOWER)} <= pieces
    assert max(map(len, pieces)) in first_lattice(path).sizes

import random
from collections import Counter

from texts import WORD, made_up

from fleetpulse.llm.quality_rules import judge_quality, kept_documents

SCHEMA = "doc_id long, text string, kept string, score string"


def plain_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeat = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    n = len(words)
    failed = n < 50 or 100 * len(repeat) > 50 * n
    return [n, sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(repeat), failed]


def tables(spark):
    rng = random.Random(8)
    texts = [made_up(rng, rng.randrange(40, 300), 200) for _ in range(60)]
    noisy = [" ".join(f"{x}{rng.choice(['%%%', '***'])}" for x in made_up(rng, 200, 200).split()) for _ in range(30)]
    odd = [None, "", " \n\n ", "é 日本  x", "a b c\na b c\n a b c\n\n" * 30, "x" * 100_000, "one\r\none\rone\n" * 3, texts[0], noisy[0]]
    docs = [(i, x, "clash", None) for i, x in enumerate([*texts, *noisy, *odd])] + [(None, texts[1], "clash", None)]
    labels = [(i, int(i < 60)) for i in range(0, 90, 2)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_counts_and_verdicts(spark):
    docs, labels = tables(spark)
    got = judge_quality(docs, labels).collect()
    assert len(got) == docs.count()
    for x in got:
        want = plain_counts(x.row.text)
        assert [x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed] == want
        if x.row.doc_id is not None and x.row.doc_id < 90:
            assert x.kept == (x.row.doc_id < 60 and not x.base_failed)
    kept = kept_documents(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(x.kept for x in got)


def test_without_documents_or_labels(spark):
    docs, labels = tables(spark)
    assert judge_quality(docs.limit(0), labels).collect() == []
    assert judge_quality(docs, labels.limit(0)).count() == docs.count()

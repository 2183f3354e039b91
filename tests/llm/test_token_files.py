import os
import random

import tokenizers
from texts import made_up

from fleetpulse.config import new_work_dir
from fleetpulse.llm.token_files import END_ID, VOCABULARY, read_token_files, write_token_files

SCHEMA = "ids string, doc_id long, text string"


def test_files_hold_the_public_encoders_ids_in_order(spark):
    rng = random.Random(7)
    texts = [made_up(rng, rng.randrange(80)) for _ in range(200)]
    texts += [None, "", "  é  日本\n\n x", "<|endoftext|> it's", "ab " * 20_000]
    rows = [("clash", 7 * i % 211, x) for i, x in enumerate(texts)] + [("clash", 14, "again"), ("clash", None, "no id")]
    path = new_work_dir(spark, "test-token-files")
    write_token_files(spark.createDataFrame(rows, SCHEMA), path)
    got = read_token_files(spark, path)
    assert got.where("doc_id = 14").count() == 2
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = True
    want, start = [], 0
    for _, doc_id, text in sorted(rows, key=lambda x: (-1 if x[1] is None else x[1], x[2] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, got.collect()), key=lambda x: x[1]) == want


def rows_read(found) -> int:
    """Rows that the file scan of a collected query handed on."""
    found.collect()
    return found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_a_lookup_reads_only_the_rows_around_the_document(spark):
    docs = spark.range(20_000).selectExpr("'' as ids", "2 * id as doc_id", "concat('document ', id) as text")
    path = new_work_dir(spark, "test-token-files")
    write_token_files(docs.coalesce(1), path)
    stored = spark.read.orc(path)
    assert rows_read(stored) == 20_000
    assert 1 <= rows_read(stored.where("doc_id = 24680")) <= 1000  # the index leaves one group of rows
    assert sum(rows_read(stored.where(f"doc_id = {i}")) for i in range(10_001, 10_041, 2)) <= 5000  # Bloom filters leave none, mostly


def test_empty_table(spark):
    path = new_work_dir(spark, "test-token-files")
    write_token_files(spark.createDataFrame([], SCHEMA), path)
    assert read_token_files(spark, path).collect() == []

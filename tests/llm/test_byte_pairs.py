import base64
import os
import random

import pytest
import tiktoken
from texts import made_up

from fleetpulse.llm.byte_pairs import PATTERN, VOCABULARY, decode_ids, encode_texts

SCHEMA = "ids string, doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_public_encoder_and_decode_back(spark, tokenizer):
    rng = random.Random(10)
    letters = "aaabcdeinrst ETé ñß日本🎉'\n\t .,!0129  　\x1c"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)]
    texts += [made_up(rng, 5000), "aab" * 4000, "x" * 3001, " " * 500, "It's we'll\r\n don't", "<|endoftext|>", "", texts[3]]
    docs = spark.createDataFrame([("clash", i, x) for i, x in enumerate(texts)] + [("clash", None, None)], SCHEMA)
    for x in decode_ids(encode_texts(docs)).collect():
        text = x.row.text or ""
        assert x.ids == tokenizer.encode_ordinary(text)
        assert bytes(x.decoded).decode() == text
    assert encode_texts(docs.limit(0)).collect() == []

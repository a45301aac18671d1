"""Token ids are those of the tokenizers library, and decode to the text again."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from airspark.llm import bpe

ALPHABETS = ["ab", "aab ", "the in er on re", "éàüß a", "中文字a ", "  \n\t a", " 01 9²", "'s'll t", "՘\U0001e6c0a 1", "\x1c\x85　a", "😀👍🏽 a"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def test_random_texts_get_the_same_ids(path, tokenizer):
    rng, encode = random.Random(4), bpe.encoder(path).encode
    for _ in range(8_000):
        text = "".join(rng.choices(rng.choice(ALPHABETS) + rng.choice(ALPHABETS), k=rng.randrange(1, 25)))
        text += ("<|endoftext|>" + text) * (rng.random() < 0.1)
        assert np.frombuffer(encode(text), bpe.ID).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_random_tokens_side_by_side_get_the_same_ids(path, tokenizer):
    rng, encoder = random.Random(5), bpe.encoder(path)
    for _ in range(8_000):
        text = b"".join(rng.choices(encoder.tokens, k=rng.randrange(2, 5))).decode("utf-8", "ignore")
        assert np.frombuffer(encoder.encode(text), bpe.ID).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("text", ["a" * 200_000, " " * 200_000 + "x", "ab" * 100_000, "\n" * 100_000, "".join(random.Random(6).choices("abcdefghij", k=200_000))])
def test_long_pieces_take_linear_time(path, tokenizer, text):
    assert np.frombuffer(bpe.encoder(path).encode(text), bpe.ID).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_odd_rows_survive_a_round_trip(spark, path, tokenizer):
    texts = [None, "", " ", "Zwei Wörter, zweimal.", "Zwei Wörter, zweimal.", "<|endoftext|>", "x" * 50_000, "日本 " * 9000]
    rows = [(i, text, "clash", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, decoded int")
    for table, n in ((docs, len(rows)), (docs.limit(0), 0)):
        tokens = bpe.encode(table, path)
        found = bpe.decode(tokens, path, text_column="decoded").collect()
        assert len(found) == n and tokens.columns == ["doc_id", "text", "decoded", "ids"]
        for r in found:
            assert r.decoded == (r.text or "") and r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids


def test_odd_ids_decode_as_the_library_does(spark, path, tokenizer):
    lists = [None, [], [None], [-1, 64, 99_999_999], [50256, 0], [160, 100], [220] * 5, [162, 245, 98, 160]]
    tokens = spark.createDataFrame(list(enumerate(lists)), "id int, ids array<int>")
    for r in bpe.decode(tokens, path).collect():
        known = [i for i in r.ids or [] if i is not None and 0 <= i < 50257]
        assert r.text == tokenizer.decode(known, skip_special_tokens=False)

"""Fast tokenization gives exactly the tokenizer's ids."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vocatlas.llm.packing import read_tokenizer
from vocatlas.llm.tokenizing import WordTokenizer


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer()


def expected(definition, texts):
    encoder = Tokenizer.from_str(definition)
    return [np.array(encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]


def test_plain_chunks_do_not_need_the_slow_tokenizer(definition):
    texts = ["Straße!!! it's 2024-05-31, DON'T ''S x'LL [a]^b\\c ~~ &&& $9.99", "ÀÉÎ ###\nend.###  two"]
    found = []

    class Recorder:
        def encode_batch_fast(self, chunks, add_special_tokens):
            found.extend(chunks)
            return Tokenizer.from_str(definition).encode_batch_fast(chunks, add_special_tokens=add_special_tokens)

    encoder = WordTokenizer(definition)
    encoder.tokenizer = Recorder()
    assert encoder.encode(texts) == expected(definition, texts)
    assert set(found) <= {""}


def test_random_texts(definition):
    rng = random.Random(4)
    parts = [*map(chr, range(1, 0x250)), *"ΣσςİǅﬁŉK", "é", "日本", "🙂", "'s", "'LL", "<|endoftext|>", "</w>", "the", "ing", " ", " ", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    plain = [*map(chr, range(0x20, 0x7F)), *"éßÿÖ", "'s", "'re", "tion", "12", " "]
    texts += ["".join(rng.choices(plain, k=rng.randrange(40))) for _ in range(3000)]
    assert WordTokenizer(definition).encode(texts) == expected(definition, texts)


def test_every_token_of_the_vocabulary(definition):
    encoder = Tokenizer.from_str(definition)
    texts = [encoder.decode([i]) for i in range(encoder.get_vocab_size())]
    assert WordTokenizer(definition).encode(texts) == expected(definition, texts)

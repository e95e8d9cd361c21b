"""Aligned tokens of two tokenizers against a plain walk over their ends."""

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vocatlas.llm import alignment
from vocatlas.llm.packing import read_tokenizer

TEXTS = ["Hello world, don't stop", "ünïcode 漢字 🎉 mixed\n\nlines\t 12345", " ", "\n", "<s> <|endoftext|> <0x41></s>", "a",
         "", None, "has ▁ the space mark", "word " * 30_000, "x" * 5000, "Hello world, don't stop", "the end\x00"]


@pytest.fixture(scope="module")
def files():
    return read_tokenizer(name="byte_bpe_50k.json"), alignment.read_model()


def plain(files):
    """Per text: the groups of ids, by encoding with the tokenizers' own libraries and walking over bytes."""
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    letters = alignment.letters_as_bytes()
    found = []
    for text in TEXTS:
        groups, left = [], {"a": [], "b": []}
        if text and "▁" not in text:
            ends = {"a": {}, "b": {}}
            at = 0
            for i in a.encode(f" {text}", add_special_tokens=False).ids:
                at += len(bytes(letters[c] for c in a.id_to_token(i)))
                ends["a"][at] = i
            at = 0
            for i in b.encode(text):
                at += 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
                ends["b"][at] = i
            for end in sorted(ends["a"].keys() | ends["b"].keys()):
                for side in "ab":
                    if end in ends[side]:
                        left[side].append(ends[side][end])
                if end in ends["a"] and end in ends["b"]:
                    groups.append((left["a"], left["b"]))
                    left = {"a": [], "b": []}
            assert left == {"a": [], "b": []}
        found.append(groups)
    return found


def test_equals_a_plain_walk(spark, files):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    found = alignment.align(docs, *files, with_groups=True).cache()
    expected = plain(files)
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups) for groups in expected]
    assert {r["doc_id"]: r["groups"] for r in found.collect()} == dict(enumerate(written))

    b_tokens = SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    spark_counts = alignment.count_links(found)
    assert {divmod(r["pair"], b_tokens): r["count"] for r in spark_counts.collect()} == counts
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rated = {r["doc_id"]: r for r in alignment.rate_links(found, spark_counts, b_tokens).collect()}
    for i, groups in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert tuple(rated[i])[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
            hashlib.sha256(written[i].encode()).hexdigest() if groups else "",
            len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))


def test_no_documents(spark, files):
    found = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.rate_links(found, alignment.count_links(found), 32_000).count() == 0

"""Fast exact tokenization with a tokenizer whose tokens mark the ends of words."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from vocatlas.llm.alphabet import letters_as_bytes

#: Chunks remembered at most per task, about 200 bytes each.
CHUNKS = 300_000
#: Latin letters that are one character in either case and have no other spelling after normalisation.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Stand for the ends of words and chunks, which hold no white space.
END_OF_WORD, END_OF_CHUNK = b" ", b"\n"


class PlainChunks:
    """Encodes many chunks of Latin letters, digits and ASCII signs at once.

    Chunks are split into words by the tokenizer's own pattern, and bytes are merged in the order of
    its ids.  A word's last letter takes its end mark before anything else, as in the tokenizer, where
    the marked letters are tokens from the start.
    """

    def __init__(self, definition: str):
        letters = letters_as_bytes()
        described = json.loads(definition)
        mark, special = described["model"]["end_of_word_suffix"], {t["content"] for t in described["added_tokens"]}
        ids = {}
        for token, i in described["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(mark) or token
                ids[bytes(map(letters.__getitem__, word)) + END_OF_WORD * (word != token)] = i
        order = sorted(ids, key=lambda token: (not (len(token) == 2 and token.endswith(END_OF_WORD)), ids[token]))
        ranks = {token: i for i, token in enumerate(order)}
        self.merges = Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array([ids[token] for token in order], "<u4")
        self.end = ranks[END_OF_CHUNK]

        pattern = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = re.compile(pattern.replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9"))
        # The tokenizer looks for added tokens before it splits words, so a chunk that may hold one is not plain.
        signs = {chr(code) for code in range(ord("!"), ord("~") + 1) if not chr(code).isalpha()}
        signs -= {token[0] for token in special}
        self.plain = re.compile(f"[{LETTERS}{re.escape(''.join(signs))}]+")

    def among(self, chunks: set[str]) -> list[str]:
        """The chunks that can be encoded here."""
        return list(filter(self.plain.fullmatch, chunks))

    def encode(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, four bytes each."""
        lines = "".join([chunk + "\n" for chunk in chunks]).lower()
        found = self.merges.encode_to_numpy(self.words.sub(r"\g<0> ", lines))
        is_end = found == self.end
        ends = np.flatnonzero(is_end)
        ends = (4 * (ends - np.arange(len(ends)))).tolist()
        ids = self.ids[found[~is_end]].tobytes()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def plain_chunks(definition: str) -> PlainChunks:
    """The encoder of plain chunks for a tokenizer; a process keeps it from task to task."""
    return PlainChunks(definition)


class WordTokenizer:
    """Encodes whole texts to little-endian 32-bit ids for a tokenizer that never joins characters across spaces."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.plain = plain_chunks(definition)
        self.chunks: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        plain = self.plain.among(chunks)
        self.chunks.update(zip(plain, self.plain.encode(plain)))
        other = list(chunks.difference(plain))
        self.chunks.update(zip(other, (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(
            other, add_special_tokens=False))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.chunks) > CHUNKS:
            self.chunks.clear()
        new = set().union(*split).difference(self.chunks)
        if new:
            self._learn(new)
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]

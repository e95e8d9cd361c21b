"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards, gives every byte a
probability for each language, and a document the mean over its bytes.  It is
trained in numpy by backpropagation through time on a bounded sample of
labelled documents, then sent to the tasks, which label whole texts in pieces
of equal length so that thousands of pieces advance together.

Defined results for odd input: a text that is null, empty or without a letter
gets ``und`` with score 0, and so does every text when no labelled document
exists; documents without a label are never learned from; a null ``doc_id``
counts as an empty one when documents are dealt to training or held out; rows
that share a ``doc_id`` are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm import texts

UNKNOWN = "und"
#: Stretches of labelled text learned from, per language, and the characters of each: the bound of the training sample.
SAMPLE_STRETCHES = 600
STRETCH = 512
#: Bytes of a piece of text, and pieces that advance together.
PIECE, PIECES = 128, 2048


def held_out(doc_id: str | Column = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id, F.lit(""))
    return F.crc32(text) % parts == part


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class GatedUnit:
    """One direction: gates from the current byte (``table``) and from the previous state (``weights``).

    Arrays hold one row per unit and one column per piece of text, so that each gate is one block of memory.
    """

    table: np.ndarray    # 3 units x 256: reset gate, update gate, candidate
    weights: np.ndarray  # 3 units x units

    def run(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step for ``codes`` (steps x pieces); ``trace`` collects what training needs."""
        units = self.weights.shape[1]
        state = np.zeros((units, codes.shape[1]), np.float32)
        states = np.empty((len(codes), *state.shape), np.float32)
        for t, code in enumerate(codes):
            given, back = self.table.take(code, axis=1), self.weights @ state
            gates = given[:2 * units]
            gates += back[:2 * units]
            reset, update = np.split(_sigmoid(gates), 2)
            candidate = reset * back[2 * units:]
            candidate += given[2 * units:]
            np.tanh(candidate, out=candidate)
            if trace is not None:
                trace.append((code, state, reset, update, candidate, back[2 * units:]))
            state = np.subtract(state, candidate, out=states[t])
            state *= update
            state += candidate
        return states

    def gradients(self, trace: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time of the loss gradients ``above`` of all states."""
        d_table, d_weights = np.zeros((256, len(self.table)), np.float32), np.zeros_like(self.weights)
        d_state = np.zeros_like(above[0])
        for (code, before, reset, update, candidate, back), more in zip(reversed(trace), above[::-1]):
            d_state = d_state + more
            d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
            d_update = d_state * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * back * reset * (1 - reset)
            d_back = np.concatenate([d_reset, d_update, d_candidate * reset])
            np.add.at(d_table, code, np.concatenate([d_reset, d_update, d_candidate]).T)
            d_weights += d_back @ before.T
            d_state = d_state * update + self.weights.T @ d_back
        return d_table.T, d_weights


@dataclass
class LanguageNetwork:
    """Both directions and the layer that turns their states into language probabilities at each byte."""

    languages: list[str]
    forwards: GatedUnit
    backwards: GatedUnit
    out: np.ndarray   # languages x 2 units
    bias: np.ndarray  # languages x 1

    @classmethod
    def new(cls, languages: list[str], units: int, rng: np.random.Generator) -> LanguageNetwork:
        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, GatedUnit(draw(3 * units, 256), draw(3 * units, units)),
                   GatedUnit(draw(3 * units, 256), draw(3 * units, units)), draw(len(languages), 2 * units),
                   np.zeros((len(languages), 1), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.forwards.table, self.forwards.weights, self.backwards.table, self.backwards.weights,
                self.out, self.bias]

    def label(self, codes: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
        """Language probabilities at every byte of ``codes`` (steps x languages x pieces), and the states behind them."""
        units = self.forwards.weights.shape[1]
        ahead, behind = traces or (None, None)
        first, second = self.forwards.run(codes, ahead), self.backwards.run(codes[::-1], behind)[::-1]
        scores = self.out[:, :units] @ first
        scores += self.out[:, units:] @ second
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, first, second

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over the bytes of each text; zeros for an empty one."""
        lengths = np.diff(offsets)
        pieces = -(-lengths // PIECE)
        text = np.repeat(np.arange(len(lengths)), pieces)
        place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = offsets[text] + place * PIECE
        size = np.minimum(offsets[text + 1] - begin, PIECE)
        sums = np.zeros((len(lengths), len(self.languages)))
        padded = np.concatenate([data, np.zeros(PIECE, np.uint8)])
        for at in range(0, len(text), PIECES):
            some = slice(at, at + PIECES)
            real = np.arange(PIECE)[:, None] < size[some]
            codes = padded[begin[some] + np.arange(PIECE)[:, None]] * real
            chances = self.label(codes)[0]
            chances *= real[:, None]
            np.add.at(sums, text[some], chances.sum(axis=0).T)
        return sums / np.maximum(lengths, 1)[:, None]


def train(samples: list[tuple[str, bytes]], units: int = 4, steps: int = 400, pieces: int = 192,
          length: int = 64, rate: float = 0.01, seed: int = 7) -> LanguageNetwork:
    """Train on (language, text) pairs with cross-entropy at every byte, by Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in samples})
    network = LanguageNetwork.new(languages, units, rng)
    by_language = [[np.frombuffer(text, np.uint8) for lang, text in samples if lang == name and text]
                   for name in languages]
    by_language = [found or [np.zeros(1, np.uint8)] for found in by_language]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    for step in range(1, steps + 1):
        target = rng.integers(0, len(languages), pieces)
        codes = np.zeros((length, pieces), np.uint8)
        for i, k in enumerate(target):
            text = by_language[k][rng.integers(len(by_language[k]))]
            begin = rng.integers(max(1, len(text) - length + 1))
            part = text[begin:begin + length]
            codes[:len(part), i] = part
        traces: tuple[list, list] = ([], [])
        chances, first, second = network.label(codes, traces)
        chances[:, target, np.arange(pieces)] -= 1
        chances /= pieces * length
        d_states = network.out.T @ chances
        grads = [*network.forwards.gradients(traces[0], d_states[:, :units]),
                 *network.backwards.gradients(traces[1], d_states[::-1, units:]),
                 np.concatenate([np.einsum("tln,tun->lu", chances, states) for states in (first, second)], axis=1),
                 chances.sum(axis=(0, 2))[:, None]]
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, (m, v) in zip(network.parameters(), grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_STRETCHES) -> list[tuple[str, bytes]]:
    """About ``per_language`` stretches of each language, drawn alike from all parts of all training documents."""
    known = docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn(
        "stretches", F.ceil(F.length("text") / STRETCH).cast("int"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.sum("stretches").alias("n")).collect()}
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    limit = share[F.col("lang")] * (1 << 30)
    places = F.filter(F.sequence(F.lit(0), F.col("stretches") - 1), lambda i: F.pmod(
        F.xxhash64(F.col("doc_id").cast("string"), i), F.lit(1 << 30)) < limit)
    rows = (known.select("lang", "text", F.explode(places).alias("place"))
            .select("lang", F.substring("text", F.col("place") * STRETCH + 1, F.lit(STRETCH)).alias("text")).collect())
    return sorted((r["lang"], r["text"].encode()) for r in rows)


def _judge(spark: SparkSession, samples: list[tuple[str, bytes]]):
    """A function giving the language and score of each text in a batch, trained on ``samples``."""
    network = spark.sparkContext.broadcast(train(samples) if samples else None)

    def judge(data: np.ndarray, offsets: np.ndarray, lettered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if network.value is None:
            return np.full(len(lettered), UNKNOWN, object), np.zeros(len(lettered))
        chances = network.value.pool(data, offsets)
        names = np.array(network.value.languages, object)[chances.argmax(axis=1)]
        return (np.where(lettered, names, UNKNOWN),
                np.where(lettered, np.clip(chances.max(axis=1), 0, 1), 0.0))

    return judge


def _lettered(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (its mean probability over the text's bytes) of each document."""
    judge = _judge(docs.sparkSession, labelled_sample(docs))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            names, scores = judge(data, offsets, _lettered(rows.column(2)))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        label, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """The documents written mainly in one known language, with all their columns.

    Rejected are texts without a letter and those in which no language reaches the mean probability ``least``.
    Without labelled documents to learn from, all texts with a letter stay.
    """
    samples = labelled_sample(docs)
    if not samples:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judge = _judge(docs.sparkSession, samples)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            names, scores = judge(data, offsets, _lettered(rows.column(rows.schema.get_field_index("text"))))
            yield rows.filter(pa.array((names != UNKNOWN) & (scores >= least)))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document under ``base``."""
    return identify(spark.read.parquet(f"{base}/documents.parquet"))

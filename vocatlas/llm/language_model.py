"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

Every word in the training documents is counted by Spark and given a class: the
most frequent words one each, all others a class shared with words that follow
the same frequent words.  The number of shared classes grows with the
vocabulary.  Every neighbouring pair of tokens, counted by class, trains the
model: the score of a class after another is the product of their two vectors
plus a bias, learned by telling real pairs from noise.  One matrix product then
gives the normalised log-probability of every class after every other, and the
words of a class share its probability in proportion to their counts.  So the
probabilities of all words known, and one unknown, add up to 1.

Texts are read with A-Z in lower case; tokens are the words between white space
and one end per text.  Defined results for odd input: a null or empty text is
one end token; without training documents every token is unknown and costs
nothing (scores are 0); a null ``doc_id`` counts as an empty one when documents
are dealt; rows that share a ``doc_id`` are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm import texts
from vocatlas.llm.language import held_out
from vocatlas.llm.work import settle

#: Words with a class of their own.
FREQUENT = 1000
#: Words whose counts and classes are sent to every task (24 MB at most); those of rarer ones are joined.
LISTED = 1_000_000
#: Rounds that learn the shared classes, and how many words' worth of the average each class is smoothed by.
ROUNDS, SMOOTH = 2, 20.0
#: Tokens held by a task before it hands on their contexts, and contexts compared with all classes at once.
HELD, COMPARED = 4_000_000, 1 << 14
#: Bits that hold how often a word occurs in one context.
TIMES = 44
UNITS = 24
END = 0


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every token of a block of texts, and where each text begins; a text ends with ``END``."""
    starts, lengths, first = texts.find_words(data, offsets, texts.WHITE_SPACE)
    codes = texts.word_codes(texts.LOWER[data], starts, lengths)
    return np.insert(codes, first[1:], np.uint64(END)), first + np.arange(len(first))


@dataclass
class WordList:
    """Words by their codes in order, with counts and classes; ``other`` is the class of words not listed."""

    codes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    other: int

    @classmethod
    def of(cls, codes: np.ndarray, counts: np.ndarray, classes: np.ndarray, other: int) -> WordList:
        codes = codes.astype(np.int64).view(np.uint64)
        order = np.argsort(codes)
        return cls(codes[order], counts[order].astype(np.int64), classes[order].astype(np.int64), other)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is -1 for words not listed."""
        if not len(self.codes):
            return np.full(len(codes), self.other), np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = self.codes[at] == codes
        return np.where(found, self.classes[at], self.other), np.where(found, self.counts[at], -1)


def previous(classes: np.ndarray, begin: np.ndarray, start: int) -> np.ndarray:
    """The class before each token; ``start`` for the first one of a text."""
    before = np.roll(classes, 1)
    before[begin[:-1]] = start
    return before


def train(pairs: np.ndarray, steps: int | None = None, batch: int = 4096, noise: int = 256, rate: float = 0.02,
          seed: int = 11) -> np.ndarray:
    """Natural log-probability of each class (columns) after each class or the start of a text (last row).

    ``pairs`` counts the classes that follow each other.  Biases start at the classes' frequencies, so
    that the vectors learn only what the word before adds.  Unless ``steps`` are given, they grow with
    the number of different pairs.
    """
    rng = np.random.default_rng(seed)
    frequency = pairs.sum(axis=0) + 1.0
    frequency /= frequency.sum()
    bias = np.log(frequency).astype(np.float32)
    before = rng.normal(0, 0.1, (len(pairs), UNITS)).astype(np.float32)
    after = rng.normal(0, 0.1, (pairs.shape[1], UNITS)).astype(np.float32)
    cells = np.flatnonzero(pairs)
    if steps is None:
        steps = max(1500, 8 * len(cells) // batch)
    if len(cells):
        reach = np.cumsum(pairs.ravel()[cells])
        noise_reach = np.cumsum(frequency)
        squares = [np.full_like(p, 1e-8) for p in (before, after, bias)]
        # A pair is real with odds p(word | context) to noise * frequency(word).
        odds = np.log(noise * frequency).astype(np.float32)
        for step in range(steps):
            cell = cells[np.searchsorted(reach, rng.integers(0, reach[-1], batch), "right")]
            context, word = np.divmod(cell, pairs.shape[1])
            other = np.minimum(np.searchsorted(noise_reach, rng.random(noise)), len(bias) - 1)
            given = before[context]
            real = 1 / (1 + np.exp((given * after[word]).sum(axis=1) + bias[word] - odds[word]))
            false = given @ -after[other].T
            false += odds[other] - bias[other]
            np.exp(false, out=false)
            false += 1
            np.divide(-1, false, out=false)
            d_before, d_after, d_bias = np.zeros_like(before), np.zeros_like(after), np.zeros_like(bias)
            np.add.at(d_before, context, real[:, None] * after[word] + false @ after[other])
            np.add.at(d_after, word, real[:, None] * given)
            np.add.at(d_after, other, false.T @ given)
            np.add.at(d_bias, word, real)
            np.add.at(d_bias, other, false.sum(axis=0))
            pace = rate * (1 - step / steps)
            for p, g, s in zip((before, after, bias), (d_before, d_after, d_bias), squares):
                g /= batch
                s *= 0.99
                s += 0.01 * g * g
                p += pace * g / np.sqrt(s + 1e-10)
    scores = before.astype(np.float64) @ after.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def count_words(docs: DataFrame) -> DataFrame:
    """``code`` and ``count`` of every token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in texts.blocks(batches):
            codes, counts = np.unique(tokens(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "count"])

    return docs.select("text").mapInArrow(count, "code long, count long").groupBy("code").agg(
        F.sum("count").alias("count"))


def find_contexts(docs: DataFrame, words, start: int) -> DataFrame:
    """``code`` of every word not in ``words``, and how often it follows each class of listed words.

    The class is that of the last listed word before it in its text, ``start`` where there is none.
    ``contexts`` holds one number for each class found, with the class above ``TIMES`` bits that count,
    so it never has more entries than there are classes, however common the word is.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def found() -> pa.RecordBatch:
            codes, before = (np.concatenate(part) for part in zip(*held))
            order = np.lexsort((before, codes))
            codes, before = codes[order], before[order]
            new = np.ones(len(codes), bool)
            new[1:] = (codes[1:] != codes[:-1]) | (before[1:] != before[:-1])
            first = np.flatnonzero(new)
            return pa.RecordBatch.from_arrays(
                [pa.array(codes[first].view(np.int64)), pa.array(before[first]), pa.array(np.diff(np.append(first, len(codes))))],
                ["code", "before", "times"])

        for _, data, offsets in texts.blocks(batches):
            codes, begin = tokens(data, offsets)
            classes, counts = words.value.look_up(codes)
            last = np.maximum.accumulate(np.where(counts >= 0, np.arange(len(codes)), -1))
            inside = last >= np.repeat(begin[:-1], np.diff(begin))
            rare = counts < 0
            held.append((codes[rare], np.where(inside, classes[last], start)[rare].astype(np.int32)))
            size += len(held[-1][0])
            if size > HELD:
                yield found()
                held, size = [], 0
        if held:
            yield found()

    # Counts are added up before a word's contexts meet, so that a common word doesn't burden one task.
    counted = docs.select("text").mapInArrow(find, "code long, before int, times long").groupBy("code", "before").agg(
        F.sum("times").alias("times"))
    packed = counted.select("code", (F.shiftleft(F.col("before").cast("long"), TIMES) + F.col("times")).alias("context"))
    return packed.repartition("code").groupBy("code").agg(F.sort_array(F.collect_list("context")).alias("contexts"))


def read_contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All contexts of a batch of words, how often each occurs, and where those of each word begin."""
    packed = column.flatten().to_numpy()
    begin = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(column).to_numpy())])
    return packed >> TIMES, packed & ((1 << TIMES) - 1), begin


def likeliest(contexts: np.ndarray, times: np.ndarray, begin: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """For each word the class (column of ``chances``) under which its contexts (rows) are likeliest."""
    out = np.zeros(len(begin) - 1, np.int64)
    at = 0
    while at < len(out):
        end = max(int(np.searchsorted(begin, begin[at] + COMPARED, "right")) - 1, at + 1)
        some = slice(begin[at], begin[end])
        terms = chances[contexts[some]]
        terms *= times[some, None].astype(np.float32)
        out[at:end] = np.add.reduceat(terms, begin[at:end] - begin[at]).argmax(axis=1)
        at = end
    return out


def learn_classes(contexts: DataFrame, seeds: list[int], usual: np.ndarray) -> DataFrame:
    """``code``, ``count`` and ``class`` (0 up) of every word in ``contexts``.

    Each class begins as one of the ``seeds``.  In every round all words go to the class under which
    their contexts are likeliest, and each class takes on the contexts of its words.  ``usual`` has the
    share of each context among all.
    """
    spark, shape = contexts.sparkSession, (len(usual), max(1, len(seeds)))

    def chances(cells: pa.Table):
        counts = np.zeros(shape)
        counts.reshape(-1)[cells["cell"].to_numpy()] = cells["count"].to_numpy()
        counts += SMOOTH * usual[:, None]
        return spark.sparkContext.broadcast(np.log(counts / counts.sum(axis=0)).astype(np.float32))

    def tally(choose) -> pa.Table:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape[0] * shape[1], np.int64)
            for rows in batches:
                found, times, begin = read_contexts(rows.column(1))
                own = np.repeat(choose(rows.column(0), found, times, begin), np.diff(begin))
                total += np.bincount(found * shape[1] + own, times, len(total)).astype(np.int64)
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "count"])

        chosen = contexts if known is not None else contexts.filter(F.col("code").isin(seeds))
        return chosen.mapInArrow(count, "cell long, count long").groupBy("cell").agg(
            F.sum("count").alias("count")).toArrow()

    known = None
    number = {code: i for i, code in enumerate(seeds)}
    known = chances(tally(lambda codes, *_: np.array([number[code] for code in codes.to_pylist()], np.int64)))
    for _ in range(ROUNDS - 1):
        known = chances(tally(lambda _, *found, known=known: likeliest(*found, known.value)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found, times, begin = read_contexts(rows.column(1))
            count = np.add.reduceat(times, begin[:-1]) if len(times) else times
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(count), pa.array(likeliest(found, times, begin, known.value))],
                ["code", "count", "class"])

    return contexts.mapInArrow(place, "code long, count long, class long")


#: A token and the one before: their classes, and the codes of those whose class must be joined.
PAIR = pa.struct([("before", pa.int64()), ("before_class", pa.int64()), ("word", pa.int64()), ("word_class", pa.int64())])
PAIR_COLUMNS = "before long, before_class long, word long, word_class long"


def open_pairs(codes: np.ndarray, classes: np.ndarray, counts: np.ndarray, begin: np.ndarray, start: int
               ) -> tuple[np.ndarray, pa.StructArray]:
    """Which tokens aren't listed or follow one that isn't, and these as ``PAIR``."""
    away = counts < 0
    after = np.roll(away, 1)
    after[begin[:-1]] = False
    some = away | after
    code = codes.view(np.int64)
    return some, pa.StructArray.from_arrays([
        pa.array(np.roll(code, 1)[some], mask=~after[some]), pa.array(previous(classes, begin, start)[some]),
        pa.array(code[some], mask=~away[some]), pa.array(classes[some])], fields=list(PAIR))


def join_classes(pairs: DataFrame, rest: DataFrame) -> DataFrame:
    """``pairs`` with the classes of words in ``rest``, and the count of the later word as ``size``.

    Most pairs have one word to look up, so they are joined once, by that word.  Only the few pairs of
    two such words are joined by the one before first.
    """
    two, later = F.col("before").isNotNull() & F.col("word").isNotNull(), F.col("word").isNotNull()
    earlier = rest.select(F.col("code").alias("before"), F.col("class").alias("found"))
    begun = pairs.filter(two).join(earlier, "before", "left").withColumn(
        "before_class", F.coalesce("found", "before_class")).drop("found")
    found = rest.select(F.col("code").alias("key"), F.col("class").alias("found"), F.col("count").alias("size"))
    joined = pairs.filter(~two).unionByName(begun).join(found, F.coalesce("word", "before") == F.col("key"), "left")
    return joined.withColumns({
        "before_class": F.when(later, F.col("before_class")).otherwise(F.coalesce("found", "before_class")),
        "word_class": F.when(later, F.coalesce("found", "word_class")).otherwise(F.col("word_class")),
        "size": F.when(later, F.col("size"))}).drop("key", "found")


def count_pairs(docs: DataFrame, words, rest: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one, and the start of a text (last row)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes + 1) * classes, np.int64)
        for _, data, offsets in texts.blocks(batches):
            codes, begin = tokens(data, offsets)
            found, seen = words.value.look_up(codes)
            some, pairs = open_pairs(codes, found, seen, begin, classes)
            total += np.bincount((previous(found, begin, classes) * classes + found)[~some], minlength=len(total))
            yield pa.RecordBatch.from_arrays([*pairs.flatten(), pa.array(np.ones(len(pairs), np.int64))], names)
        cells = np.flatnonzero(total)
        none = pa.nulls(len(cells), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, pa.array(cells // classes), none, pa.array(cells % classes), pa.array(total[cells])], names)

    names = [*(field.name for field in PAIR), "n"]
    found = settle(docs.select("text").mapInArrow(count, f"{PAIR_COLUMNS}, n long"), "pairs")
    whole = F.col("before").isNull() & F.col("word").isNull()
    joined = join_classes(found.filter(~whole), rest).select("before_class", "word_class", "n")
    cells = found.filter(whole).select("before_class", "word_class", "n").union(joined).groupBy(
        "before_class", "word_class").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((classes + 1, classes), np.int64)
    pairs[cells["before_class"].to_numpy(), cells["word_class"].to_numpy()] = cells["n"].to_numpy()
    return pairs


def score_texts(docs: DataFrame, frequent: int = FREQUENT, listed: int = LISTED) -> DataFrame:
    """Log10 probability of each whole text, learned from the documents that aren't held out.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by word counts alone) and ``score`` (by the model).
    """
    spark = docs.sparkSession
    learned = docs.filter(~held_out(parts=7, part=2))
    counts = settle(count_words(learned), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    every = total + distinct + 1
    # Every word beyond the frequent ones shares a class; each class begins as one of the next frequent words.
    shared = int(np.ceil(2 * max(0, distinct - frequent) ** (1 / 3)))
    top = [tuple(r) for r in counts.orderBy(F.desc("count"), "code").limit(frequent + shared).collect()]
    seeds, top = [code for code, _ in top[frequent:]], top[:frequent]
    own, sizes = np.array([code for code, _ in top], np.int64), np.array([n for _, n in top], np.int64)
    classes = len(top) + len(seeds)

    singles = spark.sparkContext.broadcast(WordList.of(own, sizes, np.arange(len(top)), len(top)))
    contexts = settle(find_contexts(learned, singles, len(top)), "contexts")
    usual = np.append(sizes, 1) + 1.0
    rare = settle(learn_classes(contexts, seeds, usual / usual.sum()).withColumn(
        "class", F.col("class") + len(top)), "classes")
    mass = np.append(sizes + 1, np.ones(len(seeds), np.int64))
    for row in rare.groupBy("class").agg(F.sum(F.col("count") + 1).alias("mass")).collect():
        mass[row["class"]] = row["mass"]

    # The list takes all words above some count, as many as it can hold.
    floor, room = 0, listed - len(top)
    for row in rare.groupBy("count").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("count")).collect():
        room -= row["n"]
        if room < 0:
            floor = row["count"]
            break
    more = rare.filter(F.col("count") > floor).toArrow()
    rest = rare.filter(F.col("count") <= floor)
    unknown = classes + 1
    words = spark.sparkContext.broadcast(WordList.of(
        *(np.concatenate([a, more[name].to_numpy()]) for a, name in
          ((own, "code"), (sizes, "count"), (np.arange(len(top)), "class"))), unknown))

    # An unknown word has the probability of a count of 0 after any other, and tells nothing of the next.
    model = np.full((classes + 2, classes + 2), -np.log10(every))
    if classes:
        model[:-1, :classes] = train(count_pairs(learned, words, rest, classes)) / np.log(10)
        model[-1, :classes] = np.log10(mass / mass.sum())
        model[:, :classes] += np.log10(1 - 1 / every) - np.log10(mass)
    model = spark.sparkContext.broadcast(model.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows, data, offsets in texts.blocks(batches):
            codes, begin = tokens(data, offsets)
            found, seen = words.value.look_up(codes)
            size = np.log10(np.maximum(seen, 0) + 1.0)
            some, pairs = open_pairs(codes, found, seen, begin, classes)
            chance = np.where(some, 0, model.value[previous(found, begin, classes), found]) + size
            ends = np.concatenate([[0], np.cumsum(some)])[begin]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + rows.num_rows)), rows.column(0), rows.column(1), pa.array(np.diff(begin)),
                pa.array(np.add.reduceat(seen >= 0, begin[:-1], dtype=np.int64)),
                pa.array(np.add.reduceat(size - np.log10(every), begin[:-1])),
                pa.array(np.add.reduceat(chance.astype(np.float64), begin[:-1])),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "open"])
            row += rows.num_rows

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            before, word = (rows.column(i).to_numpy() for i in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(3), pa.array(model.value[before, word].astype(np.float64))],
                ["row", "size", "chance"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = settle(docs.select("doc_id", held_out(parts=7, part=2).alias("held_out"), "text").mapInArrow(
        score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, "
        f"score double, open array<struct<{PAIR_COLUMNS.replace(' ', ':').replace(',:', ',')}>>"), "scores")
    # Tokens beyond the list, and those after them: each count raises both scores alike.
    added = (join_classes(scored.select("row", F.inline("open")), rest)
             .select("row", "before_class", "word_class", "size")
             .mapInArrow(score_pairs, "row long, size long, chance double")
             .groupBy("row").agg(F.count("size").alias("known"), F.sum("chance").alias("chance"),
                                 F.coalesce(F.sum(F.log10(F.col("size") + 1)), F.lit(0.0)).alias("raised")))
    raised, chance = (F.coalesce(name, F.lit(0.0)) for name in ("raised", "chance"))
    return scored.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + raised).alias("base_score"),
        (F.col("score") + raised + chance).alias("score"))


def document_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """The probability of every document under ``base``."""
    return score_texts(spark.read.parquet(f"{base}/documents.parquet"))

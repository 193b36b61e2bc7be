"""Scoring texts with a log-bilinear neural language model.

The model predicts a token from the four before it: their vectors, weighted by
position, add up to a prediction.  Its table of vectors has a fixed size: the
most frequent words have vectors of their own, and all others share those of a
slot, chosen by a word's ending and a hash.  Within a slot words follow their
exact counts, which grow with the corpus.

A token's probability is that of its class times that of the token within the
class.  The most frequent words and the end of a text are classes of their own;
other classes hold words of like frequency and ending, or the slots of an ending,
which keeps both softmaxes short.  Training is by noise-contrastive estimation
in numpy, for classes and for words: every partition trains on its own texts and
the vectors are averaged, in two rounds that together read every training text
once.  Scoring sums over all classes and over all words of the token's class, so
probabilities are normalised.

Word counts cover all training texts.  A bounded number of the most frequent ones
is sent to all tasks; rarer words meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.texts import FOLD_CASE, mix, row_slices, span_hashes, utf8, word_parts, word_spans
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

FREQUENT_WORDS = 1 << 8  # classes of one word
OWN_COUNT = 5  # occurrences from which a word may have vectors of its own
OWN_WORDS = 1 << 13  # at most
CLASS_SIZE = 4  # times the root of the frequency rank
GROUPS = 64  # of rarer words, by their endings
SLOTS = 1 << 7  # of each group, by a hash of the word
RARE = GROUPS * SLOTS
CONTEXT = 4
WIDTH = 15  # and a bias
NOISE = 64
WORD_NOISE = 2
BATCH = 1024
SHORT_RUN = 4
SCORED_AT_ONCE = 256
RATE = 0.1
FIRST_SQUARE = 0.1
ROUNDS = 2
MERGED_ROWS = 4096
SHARED_COUNTS = 1_000_000
SLICE_BYTES = 1 << 20
END_HASH = 0  # stands for the end of a text in the table of counts


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and slots of all words, and the number of words per row."""
    data, offsets = utf8(column)
    hashes, slots, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, part, rows in word_parts(data, offsets):
        part = FOLD_CASE[part]
        starts, ends = word_spans(part, rows)
        last = part[ends - 1].astype(np.uint64)
        before = np.where(ends - starts > 1, part[ends - 2], np.uint8(0)).astype(np.uint64)
        hashes.append(span_hashes(part, starts, ends))
        ending = mix(last << np.uint64(8) | before) % np.uint64(GROUPS)
        slots.append((ending * np.uint64(SLOTS) + hashes[-1] % np.uint64(SLOTS)).astype(np.int64))
        places.append(starts + low)
    return np.concatenate(hashes), np.concatenate(slots), np.diff(np.searchsorted(np.concatenate(places), offsets))


def count_words(texts: DataFrame) -> DataFrame:
    """hash, word_slot and n of every distinct token of the texts; a text's
    end is a token with hash 0."""
    def count(batches):
        for batch in batches:
            for first, last in row_slices(utf8(batch.column(0))[1], SLICE_BYTES):
                hashes, slots, counts = words_of(batch.column(0).slice(first, last - first))
                found, at, times = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(found, np.uint64(END_HASH)).view(np.int64)),
                     pa.array(np.append(slots[at], -1)), pa.array(np.append(times, len(counts)))],
                    names=["hash", "word_slot", "times"])
    counted = texts.select("text").mapInArrow(count, "hash long, word_slot long, times long")
    return counted.groupBy("hash").agg(F.max("word_slot").alias("word_slot"), F.sum("times").alias("n"))


@dataclass
class Vocabulary:
    """Tables of word counts, and sums over all words.

    ``hashes`` (sorted), ``counts`` and ``tokens`` hold the most frequent words;
    words beyond have fewer than ``least``.  Tokens are numbered by class: words
    with vectors of their own, slots, the end of a text.  In ``tokens``,
    a word without vectors has -1.
    """
    hashes: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    least: int
    total: int
    distinct: int
    ends: int  # training texts
    chances: np.ndarray  # of each token among all
    starts: np.ndarray  # the first token of each class, and the number of tokens
    slot_sizes: np.ndarray  # smoothed number of occurrences in each slot

    @property
    def own(self) -> int:
        """Words with vectors of their own; the slots follow them."""
        return len(self.chances) - RARE - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the words in the tables, -1 if not there."""
        return find_sorted(self.hashes, hashes)

    def tokens_at(self, places: np.ndarray, slots: np.ndarray) -> np.ndarray:
        if not len(self.tokens):
            return self.own + slots
        tokens = self.tokens[places]
        return np.where((places >= 0) & (tokens >= 0), tokens, self.own + slots)


def arrange_classes(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order words, given by falling frequency with their ending groups, by
    class; also the first place of each class.

    From one power of two of the rank to the next, words of like endings stand
    together and are cut into classes of one size.
    """
    rank = np.arange(len(groups))
    level = np.log2(np.maximum(rank, 1)).astype(np.int64)
    frequent = rank < FREQUENT_WORDS
    order = np.lexsort((rank, np.where(frequent, 0, groups), np.where(frequent, 0, level)))
    size = np.where(frequent, 1, (CLASS_SIZE * np.sqrt(2.0 ** level)).astype(np.int64))
    return order, np.flatnonzero(frequent | ((rank - (1 << level)) % size == 0))


def find_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values in a sorted table, -1 if not there.  The values
    are looked up in order, which reads the table from end to end once."""
    if not len(table):
        return np.full(len(values), -1)
    order = np.argsort(values)
    ordered = values[order]
    at = np.minimum(np.searchsorted(table, ordered), len(table) - 1)
    places = np.empty(len(values), dtype=np.int64)
    places[order] = np.where(table[at] == ordered, at, -1)
    return places


def build_vocabulary(counts: DataFrame, shared: int) -> Vocabulary:
    """Gather the counts of at most ``shared`` words, and sums of all others."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    least, held = 1 << 62, 0
    for row in sizes.toLocalIterator():  # word counts take few distinct values
        held += row.words
        if held > shared:
            break
        least = row.n
    table = counts.filter((F.col("hash") != END_HASH) & (F.col("n") >= least)).toArrow()
    slot_n, slot_words, ends = np.zeros(RARE, np.int64), np.zeros(RARE, np.int64), 0
    for row in counts.groupBy("word_slot").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        if row.word_slot < 0:
            ends = row.n
        else:
            slot_n[row.word_slot], slot_words[row.word_slot] = row.n, row.words
    return arrange_vocabulary(table["hash"].to_numpy().view(np.uint64), table["n"].to_numpy(),
                              table["word_slot"].to_numpy(), least, slot_n, slot_words, ends)


def arrange_vocabulary(hashes: np.ndarray, known: np.ndarray, slots: np.ndarray, least: int,
                       slot_n: np.ndarray, slot_words: np.ndarray, ends: int) -> Vocabulary:
    """Choose the words with vectors of their own and number all tokens."""
    total, distinct = int(slot_n.sum()) + ends, int(slot_words.sum()) + (ends > 0)
    order = np.argsort(hashes)
    hashes, known, slots = hashes[order], known[order], slots[order]
    own = np.flatnonzero(known >= OWN_COUNT)
    own = own[np.lexsort((hashes[own], -known[own]))][:OWN_WORDS]
    order, starts = arrange_classes(slots[own] // SLOTS)
    own = own[order]
    tokens = np.full(len(hashes), -1, np.int32)
    tokens[own] = np.arange(len(own))
    slot_n = slot_n - np.bincount(slots[own], known[own], RARE)  # words with vectors leave their slot
    slot_words = slot_words - np.bincount(slots[own], minlength=RARE)
    chances = np.concatenate([known[own], slot_n, [ends]]) + 0.1
    return Vocabulary(hashes, known, tokens, least, total, distinct, ends, chances / chances.sum(),
                      np.concatenate([starts, np.arange(len(own), len(chances), SLOTS), [len(chances)]]),
                      slot_n + 0.1 * (slot_words + 1))


@dataclass
class LogBilinear:
    """All vectors are rows of one table: those of tokens as context (the last
    stands before a text), position weights, and those that predict classes,
    and tokens within their class.  The last column holds biases."""
    table: np.ndarray
    starts: np.ndarray  # the first token of each class, and the number of tokens
    squares: np.ndarray | None = None
    times: np.ndarray | None = None  # that each row stood for a token read

    def __post_init__(self):
        self.sizes = np.diff(self.starts)
        self.class_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.position_at = len(self.class_of) + 1
        self.classes_at = self.position_at + CONTEXT
        self.words_at = self.classes_at + len(self.sizes)

    @classmethod
    def start(cls, chances: np.ndarray, starts: np.ndarray) -> LogBilinear:
        """A model that predicts each token by its frequency."""
        random = np.random.default_rng(7)
        tokens, classes = len(chances), len(starts) - 1
        table = np.zeros((2 * tokens + 1 + CONTEXT + classes, WIDTH + 1), np.float32)
        model = cls(table, starts)
        alone = np.append(np.flatnonzero(model.sizes[model.class_of] == 1), tokens)
        table[alone, :WIDTH] = random.normal(0, 0.3, (len(alone), WIDTH))
        table[model.position_at:model.classes_at] = 0.5
        table[model.classes_at:model.words_at, :WIDTH] = random.normal(0, 0.01, (classes, WIDTH))
        sums = np.add.reduceat(chances, starts[:-1])
        table[model.classes_at:model.words_at, WIDTH] = np.log(sums)
        table[model.words_at:, WIDTH] = np.log(chances / sums[model.class_of])
        return model

    def predict(self, around: np.ndarray) -> np.ndarray:
        """For each token but the first CONTEXT ones, the vectors of those
        before it, weighted by position and added up, and a one that the
        biases are multiplied with."""
        count = len(around) - CONTEXT
        predicted = around[CONTEXT - 1:CONTEXT - 1 + count] * self.table[self.position_at]
        for i in range(1, CONTEXT):
            predicted += around[CONTEXT - 1 - i:CONTEXT - 1 - i + count] * self.table[self.position_at + i]
        predicted[:, WIDTH] = 1
        return predicted

    def log_chances(self, stream: np.ndarray) -> np.ndarray:
        """Normalised natural log-probabilities of all tokens but the first
        CONTEXT ones; 0 for what stands before a text.  Parts of the work fit
        into a processor's cache; tokens of one class are scored together."""
        targets = stream[CONTEXT:]
        predicted = np.empty((len(targets), WIDTH + 1), np.float32)
        out = np.zeros(len(targets))
        kinds = np.append(self.class_of, len(self.sizes))[targets]
        classes = np.ascontiguousarray(self.table[self.classes_at:self.words_at].T)
        for at in range(0, len(targets), SCORED_AT_ONCE):
            part = slice(at, min(at + SCORED_AT_ONCE, len(targets)))
            predicted[part] = self.predict(self.table.take(stream[at:part.stop + CONTEXT], axis=0))
            out[part] = log_softmax(predicted[part] @ classes, np.minimum(kinds[part], len(self.sizes) - 1))
        order = np.argsort(kinds.astype(np.uint16), kind="stable")
        limits = np.searchsorted(kinds[order], np.arange(len(self.sizes) + 1))
        for kind in np.flatnonzero((np.diff(limits) > 0) & (self.sizes > 1)):
            first, size = self.starts[kind], self.sizes[kind]
            words = self.table[self.words_at + first:self.words_at + first + size].T
            for at in range(limits[kind], limits[kind + 1], SCORED_AT_ONCE):
                part = order[at:min(at + SCORED_AT_ONCE, limits[kind + 1])]
                out[part] += log_softmax(predicted.take(part, axis=0) @ words, targets[part] - first)
        out[targets == len(self.class_of)] = 0
        return out

    def learn(self, stream: np.ndarray, noise: np.ndarray, log_noise: np.ndarray, random: np.random.Generator) -> None:
        """One step of noise-contrastive estimation on all tokens but the
        first CONTEXT ones: tell each token's class from noise classes, which
        the batch shares, and each token from other words of its class.
        ``log_noise`` is the log of the expected number of noise classes of
        each kind."""
        around = self.table.take(stream, axis=0)
        predicted, targets = self.predict(around), stream[CONTEXT:]
        no_target = np.flatnonzero(targets == len(self.class_of))
        kinds = self.class_of.take(targets, mode="clip")
        wanted, others = self.table.take(self.classes_at + kinds, axis=0), self.table[self.classes_at + noise]
        true = chance_of_error(log_noise[kinds] - np.einsum("ij,ij->i", predicted, wanted))
        false = chance_of_error(predicted @ others.T - log_noise[noise])
        true[no_target] = false[no_target] = 0
        wanted *= true[:, None]
        steps = wanted - false @ others

        inner = np.flatnonzero(self.sizes[kinds] > 1)
        first, sizes, within = self.starts[kinds[inner]], self.sizes[kinds[inner]], predicted[inner]
        log_rate = np.log(WORD_NOISE / sizes).astype(np.float32)
        rows, changes, inner_steps = [], [], np.zeros_like(within)
        for i in range(WORD_NOISE + 1):
            word = self.words_at + (first + (random.random(len(inner)) * sizes).astype(np.int64) if i else targets[inner])
            vectors = self.table.take(word, axis=0)
            scores = np.einsum("ij,ij->i", vectors, within) - log_rate
            error = -chance_of_error(scores) if i else chance_of_error(-scores)
            vectors *= error[:, None]
            inner_steps += vectors
            rows.append(word)
            changes.append(error[:, None] * within)
        steps[inner] += inner_steps
        steps[:, WIDTH] = 0

        to_context, to_positions = np.zeros_like(around), []
        for i in range(CONTEXT):
            at = slice(CONTEXT - 1 - i, CONTEXT - 1 - i + len(steps))
            to_context[at] += steps * self.table[self.position_at + i]
            to_positions.append(np.einsum("ij,ij->j", steps, around[at]))
        self.move(np.concatenate([stream, np.arange(self.position_at, self.classes_at), self.classes_at + kinds,
                                  *rows, self.classes_at + noise]),
                  np.concatenate([to_context, to_positions, true[:, None] * predicted, *changes, -(false.T @ predicted)]),
                  len(stream) + CONTEXT + len(kinds) + len(inner))

    def move(self, rows: np.ndarray, steps: np.ndarray, read: int) -> None:
        """Add up the steps of each row and take them, the shorter the more
        the row has moved before.  The first ``read`` rows are no noise."""
        if self.squares is None:
            self.squares = np.full(len(self.table), FIRST_SQUARE, np.float32)
            self.times = np.zeros(len(self.table), np.float32)
        order = np.argsort(rows.astype(np.uint16), kind="stable")  # short integers are sorted by counting
        rows = rows[order]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        step, rows = sum_runs(steps, order, first), rows[first]
        self.times[rows] += np.add.reduceat((order < read).astype(np.float32), first)
        self.squares[rows] += np.einsum("ij,ij->i", step, step) / (WIDTH + 1)
        step *= (RATE / np.sqrt(self.squares[rows]))[:, None]
        step += self.table.take(rows, axis=0)
        self.table[rows] = step


def sum_runs(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of runs of rows, taken in the order given; ``first`` says where
    runs start.  Most runs are short, so their first rows are added one by one."""
    counts = np.diff(np.append(first, len(order)))
    sums = values.take(order[first], axis=0)
    for i in range(1, SHORT_RUN):
        runs = np.flatnonzero(counts > i)
        sums[runs] += values.take(order[first[runs] + i], axis=0)
    runs = np.flatnonzero(counts > SHORT_RUN)
    if len(runs):
        left = counts[runs] - SHORT_RUN
        starts = np.cumsum(left) - left
        places = np.arange(left.sum()) + np.repeat(first[runs] + SHORT_RUN - starts, left)
        sums[runs] += np.add.reduceat(values.take(order[places], axis=0), starts, axis=0)
    return sums


def log_softmax(scores: np.ndarray, at: np.ndarray | int) -> np.ndarray:
    """Normalised log of one score of each row, in the array given."""
    own = scores[np.arange(len(scores)), at].astype(np.float64)
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


def chance_of_error(scores: np.ndarray) -> np.ndarray:
    """The logistic function, in the array given."""
    np.minimum(np.negative(scores, out=scores), 30, out=scores)
    np.exp(scores, out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


def token_stream(tokens: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words and ends in one row, and the row of each token from the
    first text on.  CONTEXT times the token after ``end`` stands before each text."""
    rows = np.arange(len(counts))
    places = np.arange(len(tokens)) + (np.repeat(rows, counts) + 1) * CONTEXT + np.repeat(rows, counts)
    stream = np.full(len(tokens) + len(counts) * (CONTEXT + 1), end + 1, dtype=np.int64)
    stream[places], stream[np.cumsum(counts + CONTEXT + 1) - 1] = tokens, end
    return stream, np.repeat(rows, counts + CONTEXT + 1)[CONTEXT:]


def learn_batches(model: LogBilinear, words: Vocabulary, batches) -> None:
    """Train on all texts of the batches."""
    random = np.random.default_rng(11)
    chances = np.add.reduceat(words.chances, words.starts[:-1])
    log_noise = np.log(chances * NOISE).astype(np.float32)
    for batch in batches:
        for first, last in row_slices(utf8(batch.column(0))[1], SLICE_BYTES):
            hashes, slots, counts = words_of(batch.column(0).slice(first, last - first))
            stream, _ = token_stream(words.tokens_at(words.find(hashes), slots), counts, words.own + RARE)
            noise = random.choice(len(chances), (len(stream) // BATCH + 1, NOISE), p=chances)
            for at in random.permutation(len(noise)):
                part = stream[at * BATCH:(at + 1) * BATCH + CONTEXT]
                if len(part) > CONTEXT:
                    model.learn(part, noise[at], log_noise, random)


MERGED = "block long, places binary, times binary, vectors binary"


def packed_rows(block: int, places: np.ndarray, times: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """Changes of rows in one block of the model's table, as one record.
    Changes are small, so half precision loses nothing that training tells."""
    packed = [places.astype(np.int32), times.astype(np.float32), vectors.astype(np.float16)]
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), *[pa.array([values.tobytes()], pa.binary()) for values in packed]],
        names=[f.split()[0] for f in MERGED.split(", ")])


def read_rows(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for block, places, times, vectors in zip(*(column.to_pylist() for column in batch.columns)):
        yield (block, np.frombuffer(places, np.int32), np.frombuffer(times, np.float32),
               np.frombuffer(vectors, np.float16).astype(np.float32).reshape(-1, WIDTH + 1))


def average(batches) -> Iterator[pa.RecordBatch]:
    """The mean change of each row, weighted by how often each task read its token."""
    sums = {}
    for batch in batches:
        for block, places, times, vectors in read_rows(batch):
            weights, total = sums.setdefault(block, (np.zeros(MERGED_ROWS), np.zeros((MERGED_ROWS, WIDTH + 1))))
            weights[places] += times
            total[places] += times[:, None] * vectors
    for block, (weights, total) in sums.items():
        places = np.flatnonzero(weights)
        yield packed_rows(block, places, weights[places], total[places] / weights[places, None])


def train(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Train on (part, text); part is the round that reads the text."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    table = LogBilinear.start(vocabulary.chances, vocabulary.starts).table
    for part in range(ROUNDS):
        start = context.broadcast(table)

        def learn(batches) -> Iterator[pa.RecordBatch]:
            before = start.value
            model = LogBilinear(before.copy(), shared.value.starts)
            learn_batches(model, shared.value, batches)
            if model.times is not None:
                for at in range(0, len(model.table), MERGED_ROWS):
                    places = np.flatnonzero(model.times[at:at + MERGED_ROWS])
                    if len(places):
                        yield packed_rows(at // MERGED_ROWS, places, model.times[at + places],
                                          model.table[at + places] - before[at + places])

        learned = texts.filter(F.col("part") == part).select("text").mapInArrow(learn, MERGED)
        for batch in learned.repartition("block").mapInArrow(average, MERGED).toArrow().to_batches():
            for block, places, _, vectors in read_rows(batch):
                table[block * MERGED_ROWS + places] += vectors
        start.destroy()
    shared.destroy()
    return LogBilinear(table, vocabulary.starts)


SCORED = ("row long, doc_id long, hash long, times long, n_tokens long, n_known long, base double, score double")


def _score(vocabulary, model):
    """Scores of known words per document, and the words still to be counted."""
    def score(batches):
        words, lm = vocabulary.value, model.value
        next_row = TaskContext.get().partitionId() << 33
        log_total = np.log10(words.total + 0.1 * (words.distinct + 1))
        for batch in batches:
            for first, last in row_slices(utf8(batch.column(1))[1], SLICE_BYTES):
                part = batch.slice(first, last - first)
                hashes, slots, counts = words_of(part.column(1))
                places = words.find(hashes)
                tokens = words.tokens_at(places, slots)
                stream, token_rows = token_stream(tokens, counts, words.own + RARE)
                logs = lm.log_chances(stream)
                row, n = np.repeat(np.arange(len(counts)), counts), len(counts)
                found = places >= 0
                times = np.where(found, words.counts[places], 0) if len(words.counts) else np.zeros(len(places))
                plain = np.where(found, np.log10(times + 0.1), 0)
                within = np.where(tokens >= words.own, plain - np.log10(words.slot_sizes[slots]), 0)
                base = np.bincount(row, plain, n) + np.log10(words.ends + 0.1) - (counts + 1) * log_total
                own = np.bincount(token_rows, logs, n) / np.log(10) + np.bincount(row, within, n)
                known = np.bincount(row, found, n).astype(np.int64) + int(words.ends > 0)
                rows = next_row + np.arange(n)
                next_row += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), part.column(0), pa.array(mix(rows.astype(np.uint64)).view(np.int64)),
                     pa.array(np.zeros(n, np.int64)), pa.array(counts + 1), pa.array(known), pa.array(base), pa.array(own)],
                    names=[f.split()[0] for f in SCORED.split(", ")])
                order = np.lexsort((hashes[~found], row[~found]))
                rare, rare_row = hashes[~found][order], row[~found][order]
                fresh = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (rare_row[1:] != rare_row[:-1]))[:len(rare)])
                size = len(fresh)
                none = [pa.nulls(size, kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[rare_row[fresh]]), pa.nulls(size, pa.int64()), pa.array(rare[fresh].view(np.int64)),
                     pa.array(np.diff(np.append(fresh, len(rare)))), *none],
                    names=[f.split()[0] for f in SCORED.split(", ")])
    return score


def score_texts(docs: DataFrame, learn_from: Column, shared: int = SHARED_COUNTS) -> DataFrame:
    """Train on the documents where ``learn_from`` holds and score all.

    ``docs`` needs doc_id and text.  Tokens are the white-space separated words
    with A to Z lowered, then the text's end; a null text has only the end.
    Repeated rows are scored, and learned from, each.

    Returns one row per row of ``docs``: doc_id, n_tokens, n_known (tokens
    that occur in training), train_tokens, base_score (log10 probability by
    smoothed word counts) and score (by the model).
    """
    checkpoint_root(docs.sparkSession)
    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.coalesce(learn_from, F.lit(False)).alias("learn"))
    training = wanted.filter("learn").select(
        "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).alias("part"))
    counts = count_words(training).checkpoint()
    vocabulary = build_vocabulary(counts, shared)
    model = train(training, vocabulary)
    context = docs.sparkSession.sparkContext
    scored = wanted.select("doc_id", "text").mapInArrow(
        _score(context.broadcast(vocabulary), context.broadcast(model)), SCORED)
    rare = counts.filter((F.col("n") < vocabulary.least) & (F.col("hash") != END_HASH)).select("hash", "n")
    met = scored.join(rare, "hash", "left")
    counted = F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1))
    return met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.max("base") + counted).alias("base_score"), (F.max("score") + counted).alias("score")).drop("row")


def held_out(doc_id: Column) -> Column:
    """A tenth of all documents, chosen by a checksum of the id, is not
    learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def run_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, ~held_out(F.col("doc_id"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")

"""Hidden Markov language model: latent states, trained by Baum-Welch over a whole corpus, score texts exactly.

A text is its words in lower case and one end token. Every word that occurs ``LEAST_COUNT`` times
or more in training has probabilities of its own in each state; rarer ones, whose states would be
learnt from chance, share one class, within which a word's probability follows from its count. Every round of training reads all training texts once: tasks count how often each state is
expected to emit each word and to follow each state, and Spark adds the counts up.
The scaled forward recursion then gives a text's likelihood.

The probabilities of the ``LISTED_WORDS`` most frequent words are sent to all tasks. The other words, whose number grows
with the corpus, are dealt into parts by their hashes. In each round every block of texts sends each part the counts of its own
words there, as one array, and gets their probabilities back as another. The blocks themselves are stored once, in
buckets that these arrays are dealt into, and never shuffled again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.quality import id_remainder
from tidewater.llm.words import chunks, text_bytes, word_hashes
from tidewater.llm.workspace import Workspace

#: Words whose counts and probabilities every task holds.
LISTED_WORDS = 1 << 17
#: A word has probabilities of its own in each state from so many training occurrences on.
LEAST_COUNT = 3
STATES = 8
ROUNDS = 4
#: Bytes of text that are encoded together and share the rows of their unlisted words.
BLOCK_BYTES = 8 << 20
#: In training, a longer text is read in stretches of so many tokens, which bounds memory; the steps between these aren't counted.
STRETCH = 1 << 10
#: Tokens that are read together in training.
TOGETHER = 1 << 17
#: Words of a part, about.
PART_WORDS = 1 << 18
# Pieces in which the counts of the listed words are added up.
_SLICES = 16
#: Added to a word's count in the base model.
_ADDED = 0.1
#: Tokens' worth of trust in the words' overall shares, in each state.
_PRIOR = 50.0


@dataclass
class Vocabulary:
    """The listed words' hashes in ascending order, their ranks by frequency, and the corpus counts.

    ``rare_tokens`` and ``rare_words`` are those without probabilities of their own.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    texts: int
    rare_tokens: int
    rare_words: int

    @property
    def part_bits(self) -> int:
        """The leading bits of a word's hash that name its part."""
        return max(0, int(self.distinct // PART_WORDS).bit_length())

    @property
    def unlisted(self) -> tuple[int, int]:
        """Tokens and number of the words that have probabilities of their own and aren't listed."""
        return (self.tokens - self.texts - int(self.counts.sum()) - self.rare_tokens,
                self.distinct - (self.texts > 0) - len(self.counts) - self.rare_words)

    def is_unlisted(self) -> Column:
        """Tells the rows of a table of words and their numbers ``n`` whose words aren't listed."""
        if not len(self.hashes):
            return F.lit(True)
        last, least = int(self.hashes[self.ranks.argmax()].astype(np.int64)), int(self.counts[-1])
        return (F.col("n") < least) | ((F.col("n") == least) & (F.col("word") > last))

    def ranked(self, words: np.ndarray) -> np.ndarray:
        """Each word's rank, or the number of listed words for another word."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int32)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.ranks[at], len(self.hashes)).astype(np.int32)


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of each next state, and of each symbol in each state (symbols are rows)."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def log_likelihood(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log10 probability of each sequence; sequences lie one after the other and none is empty."""
        order, heads, lengths = _by_length(counts)
        out, step, emit = np.zeros(len(counts)), self.step.astype(np.float32), np.ascontiguousarray(self.emit, np.float32)
        state, ones = np.tile(self.first.astype(np.float32), (len(counts), 1)), np.ones(step.shape, np.float32)
        for t, n in enumerate(_active(lengths)):
            now = (state[:n] @ step if t else state[:n]) * emit.take(symbols[heads[:n] + t], axis=0)
            total = now @ ones  # A row's sum in each of its columns, which is much faster than sums and quotients of short rows.
            out[:n] += np.log10(total[:, 0])
            np.divide(now, total, out=state[:n])
        result = np.empty(len(counts))
        result[order] = out
        return result

    def expected_counts(self, symbols: np.ndarray, counts: np.ndarray,
                        begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each state is expected first, after each state, and with each symbol.

        First states count only where ``begins`` says that a sequence is the beginning of a text; by default all are.
        """
        order, heads, lengths = _by_length(counts)
        begins = np.ones(len(counts), bool) if begins is None else begins[order]
        k, emit = len(self.first), np.ascontiguousarray(self.emit, np.float32)
        first, follows, emitted = np.zeros(k), np.zeros((k, k)), np.zeros((k, len(emit)))
        cuts = np.concatenate([[0], np.cumsum(lengths)])
        b = 0
        while b < len(counts):
            # Sequences of like lengths are read together, so that nearly all of them take part in every step.
            a, b = b, max(b + 1, int(np.searchsorted(cuts, cuts[b] + TOGETHER, side="right")) - 1)
            active = _active(lengths[a:b])
            ends = np.cumsum(active)
            # All first symbols, then all second ones, and so on.
            at = heads[a:b][np.arange(ends[-1]) - np.repeat(ends - active, active)] + np.repeat(np.arange(len(active)), active)
            found = symbols[at].astype(np.intp)
            shares = self._state_shares(emit.take(found, axis=0), active, follows)
            first += shares[: b - a][begins[a:b]].sum(axis=0, dtype=float)
            for state in range(k):
                emitted[state] += np.bincount(found, weights=shares[:, state], minlength=len(emit))
        return first, follows * self.step, emitted.T

    def _state_shares(self, likely: np.ndarray, active: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Each state's probability at each symbol, given the whole sequences. Adds to ``follows`` and overwrites ``likely``.

        ``likely`` has the symbols' probabilities in each state: of the ``active[0]`` first symbols, then of the second ones, and so on.
        """
        step = self.step.astype(np.float32)
        ones, shares = np.ones(step.shape, np.float32), np.empty_like(likely)
        ends = np.cumsum(active).tolist()
        steps = list(zip([0, *ends], ends))
        for t, (a, b) in enumerate(steps):
            now = shares[a:b]
            if t:
                np.matmul(before[: b - a], step, out=now)
            else:
                now[:] = self.first
            now *= likely[a:b]
            total = now @ ones  # A row's sum in each of its columns, which is much faster than sums and quotients of short rows.
            now /= total
            likely[a:b] /= total
            before = now
        backward = np.ones((active[0], len(step)), np.float32)
        for t in range(len(steps) - 1, 0, -1):
            (a, b), head = steps[t], steps[t - 1][0]
            now, ahead = backward[: b - a], likely[a:b]
            shares[a:b] *= now
            ahead *= now
            follows += shares[head : head + b - a].T @ ahead
            np.matmul(ahead, step.T, out=now)
        shares[: active[0]] *= backward
        return shares


def _by_length(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences from the longest on, where each begins, and their lengths."""
    order = np.argsort(-counts, kind="stable")
    return order, (np.cumsum(counts) - counts)[order], counts[order]


def _active(lengths: np.ndarray) -> np.ndarray:
    """How many sequences have a symbol at each step; ``lengths`` descend."""
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")


def _with_ends(ranks: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the end symbol after each text."""
    return np.insert(ranks, np.cumsum(counts), end), counts + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and its number ``n`` in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for _, _, data, offsets in chunks(*text_bytes(batch.column(0))):
                held.append(word_hashes(data, offsets)[0])
                if sum(map(len, held)) > 4_000_000:
                    yield summed()
        yield summed()

    return texts.select("text").mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The most frequent words of ``counts`` that aren't rare, and the totals over all words and ``texts`` ends."""
    rare = F.col("n") < LEAST_COUNT
    total = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(rare, F.col("n"))), F.count_if(rare)).first()
    top = counts.where(~rare).orderBy(F.desc("n"), "word").limit(LISTED_WORDS).toPandas()
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order.astype(np.int32), n, (total[0] or 0) + texts, total[1] + (texts > 0), texts,
                      total[2] or 0, total[3])


def _packed(symbols: np.ndarray) -> bytes:
    """32-bit symbols with their lowest bytes first, then the next ones: the upper bytes are mostly zeros and compress well."""
    return symbols.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4").reshape(-1)


def encoded_blocks(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Blocks of texts as symbols: listed words by rank, the end, the class of rare words, then the block's unlisted ``words``.

    ``documents`` has ``doc_id``, ``text`` and ``trained``, which tells the training texts.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last, data, offsets in chunks(*text_bytes(batch.column(1)), size=BLOCK_BYTES):
                # Hashing needs many times the memory of the text, so that a block is hashed in smaller runs.
                hashes, counts = map(np.concatenate, zip(*(word_hashes(*run) for _, _, *run in chunks(data, offsets))))
                symbols, listed = vocabulary.value.ranked(hashes), len(vocabulary.value.hashes)
                other = symbols == listed
                words, place = np.unique(hashes[other], return_inverse=True)
                symbols[other] = listed + 2 + place
                symbols, counts = _with_ends(symbols, counts, listed)
                ids, trained = (batch.column(c).slice(first, last - first) for c in (0, 2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([trained.to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()], pa.binary()),
                     pa.array([_packed(symbols)], pa.binary()), pa.array([counts.astype("<i4").tobytes()], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(words.view(np.int64)))],
                    names=["block", "doc_ids", "trained", "symbols", "counts", "words"])
                block += 1

    return documents.select("doc_id", "text", "trained").mapInArrow(
        encoded, "block bigint, doc_ids array<bigint>, trained binary, symbols binary, counts binary, words array<bigint>")


def _short(values: np.ndarray) -> bytes:
    """32-bit floats rounded to their upper halves, with the lower bytes of these first."""
    halves = ((np.ascontiguousarray(values, "<f4").view("<u4") + 0x8000) >> 16).astype("<u2")
    return halves.view(np.uint8).reshape(-1, 2).T.tobytes()


def _floats(data: bytes, rows: int, states: int) -> np.ndarray:
    """``rows`` rows of floats, which are written in full or by ``_short``."""
    if len(data) == 4 * rows * states:
        return np.frombuffer(data, "<f4").reshape(rows, states)
    halves = np.frombuffer(data, np.uint8).reshape(2, -1).T.copy().view("<u2").reshape(-1)
    return (halves.astype("<u4") << 16).view("<f4").reshape(rows, states)


def _part(word: Column, bits: int) -> Column:
    return (F.shiftrightunsigned(word, 64 - bits) if bits else F.lit(0)).cast("int")


def _ends(words: np.ndarray, bits: int) -> np.ndarray:
    """Where each part ends among unsigned hashes in ascending order."""
    if not bits:
        return np.array([len(words)])
    return np.cumsum(np.bincount((words >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits))


def with_own_words(blocks: DataFrame, counts: DataFrame, vocabulary: Vocabulary, space: Workspace) -> tuple[DataFrame, DataFrame]:
    """Tell each block how often its unlisted ``words`` occur in training, and store the blocks in buckets.

    Returns the blocks with ``own``, an array with a row per part: ``part``, and for the block's words in it ``n`` and their
    ``place`` among the part's words that have probabilities of their own (-1 for others). Also returns ``n`` of all these words by ``part``.
    """
    bits = vocabulary.part_bits

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = batch.column(1).slice(row, 1).flatten().to_numpy().view(np.uint64)
                ends = _ends(words, bits)
                parts = [(k, words[a:b].tobytes()) for k, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in parts], pa.int32()), pa.array([batch.column(0)[row].as_py()] * len(parts), pa.int64()),
                     pa.array([w for _, w in parts], pa.binary())], names=["part", "block", "words"])

    def answered(key: tuple, known: pa.Table, questions: pa.Table) -> pa.Table:
        words, n = (known.column(c).to_numpy() for c in ("word", "n"))
        order = np.argsort(words.view(np.uint64))
        words, n = np.append(words.view(np.uint64)[order], np.uint64(0)), np.append(n[order], 0).astype("<i4")
        frequent = n >= LEAST_COUNT
        places = np.where(frequent, np.cumsum(frequent) - 1, -1).astype("<i4")
        rows = [(-1, n[frequent].tobytes(), b"")]
        for block, found in zip(questions.column("block").to_pylist(), questions.column("words").to_pylist()):
            asked = np.frombuffer(found, np.uint64)
            at = np.searchsorted(words[:-1], asked)
            there = words[at] == asked
            there &= at < len(words) - 1
            rows.append((block, np.where(there, n[at], 0).astype("<i4").tobytes(), np.where(there, places[at], -1).astype("<i4").tobytes()))
        return pa.table([pa.array([key[0].as_py()] * len(rows), pa.int32()), pa.array([r[0] for r in rows], pa.int64()),
                         *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2))], names=["part", "block", "n", "place"])

    questions = blocks.select("block", "words").mapInArrow(asked, "part int, block bigint, words binary")
    answers = space.keep(counts.where(vocabulary.is_unlisted()).withColumn("part", _part(F.col("word"), bits)).groupBy("part").cogroup(questions.groupBy("part"))
                         .applyInArrow(answered, "part int, block bigint, n binary, place binary"))
    own = answers.where("block >= 0").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "n", "place"))).alias("own"))
    spark, name = blocks.sparkSession, f"sequence_model_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (blocks.drop("words").join(own, "block", "left").repartition(buckets, "block").write.bucketBy(buckets, "block")
     .option("path", f"{space.folder}/blocks").saveAsTable(name))
    parts = f"{space.folder}/parts"
    answers.where("block < 0").select("part", "n").write.parquet(parts)
    space.drop(answers)
    stored = spark.table(name)
    # Only the catalog's entry goes; the files and their buckets stay.
    spark.sql(f"DROP TABLE {name}")
    return stored, spark.read.schema("part int, n binary").parquet(parts)


def _with_weights(blocks: DataFrame, weights: DataFrame | None, *columns: str) -> DataFrame:
    """``columns`` of each block, its ``own`` words, and their ``weights`` in each state by part."""
    if weights is None:
        return blocks.select("block", *columns, "own", F.lit(None).cast("array<struct<part:int,weights:binary>>").alias("got"))
    got = weights.where("block >= 0").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "weights"))).alias("got"))
    return blocks.join(got, "block", "left").select("block", *columns, "own", "got")


@dataclass
class _OwnWords:
    """A block's unlisted words by part: counts, places and, for words that have them, probabilities in each state."""

    parts: list[int]
    sizes: list[int]
    n: np.ndarray
    place: np.ndarray
    weights: np.ndarray | None

    @classmethod
    def read(cls, own: list[dict] | None, got: list[dict] | None, states: int) -> _OwnWords:
        own = own or []
        n, place = (np.frombuffer(b"".join(row[c] for row in own), "<i4") for c in ("n", "place"))
        sizes = [len(row["place"]) // 4 for row in own]
        weights = None
        if got:
            frequent = {row["part"]: int((np.frombuffer(row["place"], "<i4") >= 0).sum()) for row in own}
            weights = np.concatenate([_floats(row["weights"], frequent[row["part"]], states) for row in got])
        return cls([row["part"] for row in own], sizes, n, place, weights)

    def emissions(self, listed: np.ndarray, other: np.ndarray) -> np.ndarray:
        """``listed`` followed by this block's words; those without probabilities have the rows of ``other``."""
        emit = np.concatenate([listed, other])
        if self.weights is not None:
            emit[len(listed) + np.flatnonzero(self.place >= 0)] = self.weights
        return emit


def train(blocks: DataFrame, parts: DataFrame, vocabulary: Vocabulary, space: Workspace, states: int = STATES,
          rounds: int = ROUNDS) -> tuple[HiddenMarkovModel, DataFrame | None]:
    """Baum-Welch over all training texts. States start with unlike tastes for listed words and rarely change.

    Returns the model of the listed words, the end and the class of rare words, and the other words' probabilities
    in each state by ``part`` and ``block``; the rows of block -1 hold those of all words of a part.
    """
    shares = np.concatenate([vocabulary.counts, [vocabulary.texts, vocabulary.rare_tokens]]) + _ADDED
    total = vocabulary.tokens + _ADDED * (vocabulary.distinct + 2)
    base = shares / total
    random = np.random.default_rng(11)
    emit = base[:, None] * np.exp(random.normal(0, 1.0, (len(base), states)))
    emit[-1] = base[-1]  # at first also stands for the unlisted words, which have no taste yet
    model = HiddenMarkovModel(np.full(states, 1 / states), np.full((states, states), 0.02 / states) + 0.98 * np.eye(states),
                              emit / emit.sum(axis=0))
    context, weights, before = blocks.sparkSession.sparkContext, None, None
    tokens, words = vocabulary.unlisted
    for turn in range(rounds if vocabulary.texts else 0):
        sent, last = context.broadcast(model), turn == rounds - 1
        packed = (lambda x: x.astype("<f4").tobytes()) if last else _short

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, size = sent.value, len(sent.value.emit)
            # Listed words, the state before each, the first state, and all unlisted words together.
            total = np.zeros((size + states + 2, states))
            for batch in batches:
                for row in range(batch.num_rows):
                    block, trained, symbols, counts, own, got = (column[row].as_py() for column in batch.columns)
                    trained, counts = np.frombuffer(trained, np.uint8) > 0, np.frombuffer(counts, "<i4")
                    symbols, counts = _unpacked(symbols)[np.repeat(trained, counts)], counts[trained]
                    own = _OwnWords.read(own, got, states)
                    emit = own.emissions(model.emit, np.repeat(model.emit[-1:], len(own.n), axis=0))
                    pieces = -(-counts // STRETCH)
                    stretches = np.full(int(pieces.sum()), STRETCH)
                    stretches[np.cumsum(pieces) - 1] = counts - (pieces - 1) * STRETCH
                    begins = np.zeros(len(stretches), bool)
                    begins[np.cumsum(pieces) - pieces] = True
                    first, follows, emitted = HiddenMarkovModel(model.first, model.step, emit).expected_counts(symbols, stretches, begins)
                    total[size : size + states] += follows
                    total[size + states] += first
                    total[:size] += emitted[:size]
                    found, frequent = emitted[size:], own.place >= 0
                    total[size - 1] += found[~frequent].sum(axis=0)
                    total[-1] += found[frequent].sum(axis=0)
                    ends = np.cumsum(own.sizes)
                    for part, a, b in zip(own.parts, [0, *ends], ends):
                        if (chosen := frequent[a:b]).any():
                            yield _message(part, block, own.place[a:b][chosen].tobytes(), packed(found[a:b][chosen]))
            for k, rows in enumerate(np.array_split(total, _SLICES)):
                yield _message(-1 - k, -1, b"", packed(rows))

        counted = space.keep(_with_weights(blocks, weights, "trained", "symbols", "counts").mapInArrow(expected, _MESSAGE))
        if before is not None:
            space.drop(before)  # The probabilities that came of it have been read.
        before = counted
        lengths = {-1 - k: len(rows) for k, rows in enumerate(np.array_split(np.arange(len(base) + states + 2), _SLICES))}
        # As many rows as there are slices: a size that doesn't grow with the corpus.
        slices = counted.where("part < 0").groupBy("part").applyInArrow(_adder(lengths, states), "part int, sums binary").collect()
        sums = np.concatenate([np.frombuffer(r["sums"], "<f8") for r in sorted(slices, key=lambda r: -r["part"])]).reshape(-1, states)
        emitted, follows, first = sums[: len(base)] + _PRIOR * base[:, None], sums[len(base) : -2] + 0.1, sums[-2] + 0.1
        trust = _PRIOR / total
        whole = emitted.sum(axis=0) + sums[-1] + trust * (tokens + _ADDED * words)
        model = HiddenMarkovModel(first / first.sum(), follows / follows.sum(axis=1, keepdims=True), emitted / whole)
        weights = parts.groupBy("part").cogroup(counted.where("part >= 0").groupBy("part")).applyInArrow(
            _answers(trust, whole, packed), "part int, block bigint, weights binary")
    return model, weights


_MESSAGE = "part int, block bigint, place binary, counts binary"


def _message(part: int, block: int, place: bytes, counts: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([place], pa.binary()),
                                       pa.array([counts], pa.binary())], names=["part", "block", "place", "counts"])


def _adder(rows: dict[int, int], states: int) -> Callable:
    """Adds up a slice of the listed words' counts, in ``rows`` rows."""

    def added(key: tuple, messages: pa.Table) -> pa.Table:
        part = key[0].as_py()
        # In order, so that a repeated task adds up the same sum.
        sums = sum(_floats(x, rows[part], states).astype(float) for x in sorted(messages.column("counts").to_pylist()))
        return pa.table([pa.array([part], pa.int32()), pa.array([sums.tobytes()], pa.binary())], names=["part", "sums"])

    return added


def _answers(trust: float, whole: np.ndarray, packed: Callable[[np.ndarray], bytes]) -> Callable:
    """Add up a part's counts and answer every block with the new probabilities of its words."""

    def answer(key: tuple, known: pa.Table, messages: pa.Table) -> pa.Table:
        n = np.frombuffer(b"".join(known.column("n").to_pylist()), "<i4")
        sums = np.repeat(trust * (n[:, None] + _ADDED), len(whole), axis=1)
        # Blocks in order, so that a repeated task adds up the same sums.
        rows = sorted(zip(*(messages.column(c).to_pylist() for c in ("block", "place", "counts"))))
        places = [np.frombuffer(place, "<i4") for _, place, _ in rows]
        for place, (_, _, counts) in zip(places, rows):
            sums[place] += _floats(counts, len(place), len(whole))
        weights = sums / whole
        found = [(-1, weights.astype("<f4").tobytes())] + [(block, packed(weights[place])) for place, (block, _, _) in zip(places, rows)]
        return pa.table([pa.array([key[0].as_py()] * len(found), pa.int32()), pa.array([f[0] for f in found], pa.int64()),
                         pa.array([f[1] for f in found], pa.binary())], names=["part", "block", "weights"])

    return answer


def score_texts(blocks: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel, weights: DataFrame | None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every text."""
    context, states = blocks.sparkSession.sparkContext, len(model.first)
    sent, listed_counts = context.broadcast(model), context.broadcast(np.append(vocabulary.counts, [vocabulary.texts, 0]))
    total = vocabulary.tokens + _ADDED * (vocabulary.distinct + 1)
    # The words without probabilities of their own, and one unknown word.
    rare = vocabulary.rare_tokens + _ADDED * (vocabulary.rare_words + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                symbols, counts, own, got = (batch.column(k)[row].as_py() for k in range(2, 6))
                symbols, counts, own = _unpacked(symbols), np.frombuffer(counts, "<i4"), _OwnWords.read(own, got, states)
                found = np.concatenate([listed_counts.value, own.n])
                emit = own.emissions(model.emit, model.emit[-1] * ((own.n[:, None] + _ADDED) / rare))
                heads = np.cumsum(counts) - counts
                base = np.add.reduceat(np.log10((found + _ADDED) / total)[symbols], heads)
                known = np.add.reduceat((found > 0)[symbols], heads, dtype=np.int64)
                score = HiddenMarkovModel(model.first, model.step, emit).log_likelihood(symbols, counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(row, 1).flatten(), pa.array(counts.astype(np.int64)), pa.array(known), pa.array(base), pa.array(score)],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return _with_weights(blocks, weights, "doc_ids", "symbols", "counts").mapInArrow(
        scored, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")


def language_model_scores(documents: DataFrame, held_out_divisor: int = 10) -> DataFrame:
    """Score all texts by a model trained on those whose id's checksum isn't divisible by ``held_out_divisor``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (the log10 probability by word counts alone) and ``score`` (by
    the hidden Markov model). A NULL text is empty and has the end token alone.
    """
    space = Workspace(documents.sparkSession, "sequence_model")
    held_out = id_remainder(F.col("doc_id"), held_out_divisor) == 0
    training = documents.where(~held_out).select("text")
    counts = space.keep(word_counts(training))
    vocabulary = read_vocabulary(counts, training.count())
    blocks = space.keep(encoded_blocks(documents.select("doc_id", "text", (~held_out).alias("trained")), vocabulary))
    stored, parts = with_own_words(blocks, counts, vocabulary, space)
    space.drop(blocks, counts)
    model, weights = train(stored, parts, vocabulary, space)
    scored = score_texts(stored, vocabulary, model, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under the hidden Markov model and under word counts."""
    return language_model_scores(spark.read.parquet(f"{folder}/documents.parquet"))

"""Pack token sequences of fixed length under several limits at once.

A sequence may hold so many tokens, so many segments (pieces of documents, which must
not attend to each other) and so many tokens that bear loss (an answer's tokens do, a
prompt's don't). Each piece goes where the product of its needs and the room left is
largest, so a piece with many loss-bearing tokens goes where there is room for these.
Pieces are placed whole while a few open sequences have room; then the fullest is topped
up with a cut piece and closed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.encoding import encoder, load_tokenizer

END_ID = 1
#: Sequences that one task fills at the same time.
OPEN_SEQUENCES = 64


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Piece:
    """The tokens from ``start`` of a document; those before ``prompt`` bear no loss."""

    document: tuple
    start: int
    length: int
    prompt: int = 0

    def loss(self, length: int) -> int:
        """Loss-bearing tokens among the first ``length``."""
        return max(0, self.start + length - max(self.start, self.prompt))

    def cut(self, length: int) -> Piece:
        """Take the first tokens off as a piece of their own."""
        head = Piece(self.document, self.start, length, self.prompt)
        self.start, self.length = self.start + length, self.length - length
        return head


@dataclass
class Sequence:
    """An open sequence and the room that it has left."""

    room: np.ndarray
    pieces: list[Piece] = field(default_factory=list)

    def fits(self, piece: Piece) -> int:
        """How many of the piece's first tokens fit."""
        tokens, segments, loss = self.room
        return int(min(piece.length, tokens, max(0, piece.prompt - piece.start) + loss)) if segments else 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= (piece.length, 1, piece.loss(piece.length))


class Packer:
    """Fills sequences one piece at a time and hands out those that are done."""

    def __init__(self, limits: Limits):
        self.whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        if self.whole.min() < 1:
            raise ValueError("every limit must be at least 1")
        self.open: list[Sequence] = []

    def place(self, piece: Piece) -> Iterator[Sequence]:
        """Place a piece, cutting it where it must be."""
        while piece.length:
            fresh = Sequence(self.whole.copy())
            if (n := fresh.fits(piece)) < piece.length or n == self.whole[0]:
                fresh.add(piece.cut(n))
                yield fresh
                continue
            need = np.array([piece.length, 1, piece.loss(piece.length)])
            if self.open:
                room = np.array([s.room for s in self.open])
                value = np.where((room >= need).all(axis=1), (room / self.whole) @ (need / self.whole), -1.0)
                best = int(value.argmax())
                if value[best] >= 0:
                    self.open[best].add(piece)
                    return
            if len(self.open) < OPEN_SEQUENCES:
                fresh.add(piece)
                self.open.append(fresh)
                return
            fullest = self.open.pop(int(room[:, 0].argmin()))
            if n := fullest.fits(piece):
                fullest.add(piece.cut(n))
            yield fullest

    def finish(self) -> Iterator[Sequence]:
        """Top up the fullest of the open sequences with what the emptiest hold, until one is left."""
        left = sorted(self.open, key=lambda s: s.room[0])
        self.open = []
        while left:
            target = left.pop(0)
            while left and target.room[0]:
                piece = left[-1].pieces[-1]
                if not (n := target.fits(piece)):
                    break
                target.add(piece.cut(n))
                if not piece.length:
                    left[-1].pieces.pop()
                    if not left[-1].pieces:
                        left.pop()
            for s in left[-1:]:  # a piece may have been cut
                s.room = self.whole - np.sum([(p.length, 1, p.loss(p.length)) for p in s.pieces], axis=0)
            yield target


_RESULT = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _rows(sequences: list[tuple[int, Sequence]]) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for number, sequence in sequences:
        offset = 0
        for p in sequence.pieces:
            doc_id, ids = p.document
            row = (doc_id, p.start, p.length, len(ids) // 4, number, offset, ids[4 * p.start : 4 * (p.start + p.length)])
            for column, value in zip(columns, row):
                column.append(value)
            offset += p.length
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                                      names=[x.split()[0] for x in _RESULT.split(", ")])


def pack_documents(documents: DataFrame, limits: Limits = Limits(), tokenizer_file: str | None = None,
                   end_id: int = END_ID, prompt_column: str | None = None, plain_names: bool = False) -> DataFrame:
    """Encode every ``text``, append ``end_id``, and pack the ids into sequences.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` (all of the document's ids), ``sequence_id``, ``offset`` (the sequence's ids before
    it) and ``ids`` (little-endian unsigned 32-bit integers). ``prompt_column`` names a text with
    which ``text`` begins and whose tokens bear no loss. A NULL text is empty and has the
    end id alone. Repeated rows are packed as often as they occur. Each task packs the
    documents that it reads, so at most one sequence a task has much padding. With
    ``plain_names`` the names of special tokens are ordinary text.
    """
    tokenizer = load_tokenizer(documents.sparkSession, tokenizer_file)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, end = encoder(tokenizer.value, plain_names), Packer(limits), np.array([end_id], "<u4").tobytes()
        number, done = TaskContext.get().partitionId() << 40, []

        def pieces() -> Iterator[Sequence]:
            for batch in batches:
                texts, prompts = batch.column(1), batch.column(2)
                if prompts.null_count < len(prompts):
                    shared = (os.path.commonprefix([p.as_py() or "", t.as_py() or ""]) for p, t in zip(prompts, texts))
                    starts = encode.encode_all(pa.array(shared, pa.large_string()))
                else:
                    starts = repeat(b"")
                for doc_id, found, start in zip(batch.column(0).to_pylist(), encode.encode_all(texts), starts):
                    ids = found + end
                    yield from packer.place(Piece((doc_id, ids), 0, len(ids) // 4, len(start) // 4))
            yield from packer.finish()

        for sequence in pieces():
            done.append((number, sequence))
            number += 1
            if len(done) == 500:
                yield _rows(done)
                done = []
        yield _rows(done)

    prompt = F.col(prompt_column) if prompt_column else F.lit(None)
    return documents.select("doc_id", "text", prompt.cast("string").alias("prompt")).mapInArrow(packed, _RESULT)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Place and checksum of each piece of ``documents`` in sequences of 2048 tokens, however many pieces these hold."""
    return pack_documents(documents, Limits(segments=2048)).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                            "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{folder}/documents.parquet"))

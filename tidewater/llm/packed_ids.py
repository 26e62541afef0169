"""Token ids written in the fewest bits that the vocabulary needs, and read back in any order.

The files are Parquet. A row is a block of whole documents: ``bits`` is the width of an
id, ``payload`` holds the ids back to back, lowest bit first, and ``doc_ids`` and ``ends``
say where each document's ids end in the block. The file with the lowest ``shard`` holds
the lowest document ids; ``first`` counts the shard's ids before the block. An id's place
in the payload follows from its position, so any range of ids is read without the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.encoding import encoder, load_tokenizer
from tidewater.llm.workspace import Workspace

END_ID = 2
#: A block is closed once it holds this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 19
_SCHEMA = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("bits", pa.int32()), ("first", pa.int64()),
                     ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                     ("payload", pa.binary())])
_DDL = ("shard int, block int, bits int, first bigint, n_ids bigint, doc_ids array<bigint>, ends array<bigint>, "
        "payload binary")


def width(vocabulary_size: int) -> int:
    """Bits that the largest id of a vocabulary needs."""
    return max(1, int(vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, back to back; eight ids fill ``bits`` bytes, and the last eight are filled up with zeros."""
    lanes = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), dtype=np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from position ``start`` to before ``stop``, reading only their bytes."""
    top, end = start // 8, -(-stop // 8)
    rows = np.frombuffer(payload, dtype=np.uint8, count=(end - top) * bits, offset=top * bits).reshape(-1, bits)
    out = np.empty((len(rows), 8), dtype="<u4")
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = np.zeros(len(rows), dtype=np.uint64)
        for k in range((shift + bits + 7) // 8):
            value |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - 8 * top : stop - 8 * top]


def write_packed_ids(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID,
                     plain_names: bool = False) -> None:
    """Encode every ``text`` and write its ids and ``end_id`` to a new folder, in ascending order of ``doc_id``.

    A NULL or empty text has the end id alone. Documents without an id come first. Rows
    that share an id stay apart, ordered by a hash of the text. An empty table gives
    files without blocks. With ``plain_names`` the names of special tokens are ordinary text.
    """
    tokenizer = load_tokenizer(documents.sparkSession, tokenizer_file)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value, plain_names)
        bits = width(max(encode.vocabulary_size, end_id + 1))
        end = np.array([end_id], dtype="<u4").tobytes()
        shard, block, first, held, ids, ends = TaskContext.get().partitionId(), 0, 0, 0, [], []
        parts: list[bytes] = []

        def close() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(parts), dtype="<u4"), bits)
            return pa.RecordBatch.from_arrays(
                [pa.array([x], field.type) for x, field in
                 zip((shard, block, bits, first, held, ids, ends, packed), _SCHEMA)], schema=_SCHEMA)

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encode.encode_all(batch.column(1))):
                parts += [found, end]
                held += len(found) // 4 + 1
                ids.append(doc_id)
                ends.append(held)
                if held >= BLOCK_IDS:
                    yield close()
                    block, first, held, ids, ends = block + 1, first + held, 0, [], []
                    parts.clear()
        if ids:
            yield close()

    ordered = (documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    ordered.select("doc_id", "text").mapInArrow(blocks, _DDL).write.parquet(path)


def read_packed_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of packed ids: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    stored = spark.read.schema(_DDL).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, bits, first, doc_ids, ends, payload = (batch.column(k)[row].as_py() for k in range(6))
                cuts = np.concatenate([[0], ends]).astype(np.int64)
                ids = unpack(payload, bits, 0, int(cuts[-1])).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()),
                     pa.array(cuts[:-1] + first), pa.array(np.diff(cuts)),
                     pa.array([ids[4 * a : 4 * b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=["shard", "doc_id", "place", "n_tokens", "ids"])

    read = stored.select("shard", "bits", "first", "doc_ids", "ends", "payload").mapInArrow(
        documents, "shard int, doc_id bigint, place bigint, n_tokens bigint, ids binary")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so the table of shard starts is small enough to broadcast.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return read.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents packed, read them back, and return each document's place and checksum."""
    path = f"{Workspace(spark, 'packed_token_ids').folder}/ids"
    write_packed_ids(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_packed_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

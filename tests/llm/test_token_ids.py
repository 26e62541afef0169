import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import no_documents, odd_documents
from tidewater.llm.encoding import Encoder
from tidewater.llm.packed_ids import pack, read_packed_ids, unpack, width, write_packed_ids
from tidewater.llm.packing import Limits, Packer, Piece, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text, end: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_word_by_word_encoding_equals_encoding_whole_texts(plain_ids):
    encoder, pick = Encoder(open(TOKENIZER, encoding="utf-8").read()), random.Random(1)
    parts = ["a", "word", "Don't", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "'s", "12,5", "é", "漢", "😀", ".", "<|endoftext|>", "\x1c", "\u200b"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]
    texts += [" ".join(pick.choices(["one,", "two", "3.", "é.", "漢,", "don't,", "..", "a,.", ".", "x\ny", "b_,"], k=9)) for _ in range(1000)]
    for text, ids in zip([*texts, None], encoder.encode_all(pa.array([*texts, None])), strict=True):
        assert ids == plain_ids(text, 0)[:-4], repr(text)
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_names_of_special_tokens_are_tokens_or_ordinary_text():
    source, text = open(TOKENIZER, encoding="utf-8").read(), pa.array(["one <|endoftext|> two"])
    tokens, ordinary = (np.frombuffer(next(Encoder(source, plain).encode_all(text)), "<u4") for plain in (False, True))
    assert len(tokens) == 4 and 50256 in tokens
    assert len(ordinary) == 9 and 50256 not in ordinary


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_ids_unpack_from_any_position(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003)
    packed = pack(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    for start, stop in ((0, 1003), (0, 0), (5, 6), (8, 16), (3, 900), (1002, 1003)):
        assert unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_width_is_that_of_the_largest_id():
    assert [width(n) for n in (1, 2, 3, 256, 257, 50257)] == [1, 1, 2, 8, 9, 16]


def test_written_ids_read_back_in_order(spark, tmp_path, plain_ids):
    documents = odd_documents(spark)
    write_packed_ids(documents, f"{tmp_path}/ids")
    rows = sorted(read_packed_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == Counter(
        (r["doc_id"], plain_ids(r["text"], 2)) for r in documents.collect())
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda x: (x is not None, x))
    place = 0
    for r in rows:
        assert (r["start"], r["n_tokens"]) == (place, len(r["ids"]) // 4)
        place += r["n_tokens"]


def test_an_empty_table_has_no_ids(spark, tmp_path):
    write_packed_ids(no_documents(spark), f"{tmp_path}/ids")
    assert read_packed_ids(spark, f"{tmp_path}/ids").count() == 0
    assert pack_documents(no_documents(spark)).count() == 0


def test_every_id_lies_in_one_piece(spark, plain_ids):
    documents = odd_documents(spark)
    pieces = pack_documents(documents.coalesce(1)).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        found[p["doc_id"], p["doc_tokens"]].append((p["start"], bytes(p["ids"])))
        assert p["length"] == len(p["ids"]) // 4 > 0
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 2048 and len(own) <= 128
    assert sum(sum(n for _, n in own) < 2048 for own in sequences.values()) <= 1
    wanted = defaultdict(list)
    for r in documents.collect():
        ids = plain_ids(r["text"], 1)
        wanted[r["doc_id"], len(ids) // 4].append(ids)
    assert found.keys() == wanted.keys()
    for key, ids in wanted.items():
        assert b"".join(x for _, x in sorted(found[key])) == b"".join(ids) or len(ids) > 1
        assert sum(len(x) for _, x in found[key]) == sum(map(len, ids))
    assert {zlib.crc32(x[0]) for k, x in wanted.items() if len(x) == 1 and k[1] <= 5} <= {
        zlib.crc32(x) for own in found.values() for _, x in own}


def test_all_limits_hold_together():
    pick, limits = random.Random(3), Limits(tokens=100, segments=4, loss_tokens=60)
    packer, done, total = Packer(limits), [], Counter()
    for k in range(400):
        n = pick.choice([1, 5, 30, 90, 250])
        total[k] = n
        done += packer.place(Piece((k, b""), 0, n, pick.randint(0, n)))
    done += packer.finish()
    for sequence in done:
        assert sum(p.length for p in sequence.pieces) <= 100
        assert len(sequence.pieces) <= 4
        assert sum(p.loss(p.length) for p in sequence.pieces) <= 60
    assert Counter({k: sum(p.length for s in done for p in s.pieces if p.document[0] == k) for k in total}) == total


def test_prompt_tokens_bear_no_loss(spark):
    chats = spark.createDataFrame([(k, "question " * 40 + "answer " * 20, "question " * 40) for k in range(30)], "doc_id bigint, text string, prompt string")
    free = pack_documents(chats.coalesce(1), Limits(tokens=400, loss_tokens=50), prompt_column="prompt")
    whole = pack_documents(chats.coalesce(1), Limits(tokens=400, loss_tokens=50))
    count = F.count_distinct("sequence_id")
    assert free.agg(count).first()[0] < whole.agg(count).first()[0]

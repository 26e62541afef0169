"""Token ids of texts from a tokenizer file, encoding each distinct word of many texts once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tidewater.llm.words import chunks, text_bytes

#: Bytes of text, about, whose distinct words are encoded together.
_TOGETHER = 16 << 20
_WORDS_A_CALL = 20_000
# A text that is empty, or has a space that comes first or last or has other white space beside it.
_ONE_PIECE = r"^$|(^|[\s\x0B\x1C-\x1F\x{85}\pZ]) | ([\s\x0B\x1C-\x1F\x{85}\pZ]|$)"


def load_tokenizer(spark: SparkSession, tokenizer_file: str | None = None) -> Broadcast:
    """Send a tokenizer file (a few MB) to the executors; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, plain_names: bool = False) -> Encoder:
    """The worker's encoder for this tokenizer, kept from task to task."""
    return Encoder(tokenizer_json, plain_names)


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer.

    Such a tokenizer never joins a space with what precedes it, so a text can be cut
    before each single space that stands between two visible characters, and a word's
    ids don't depend on its neighbours. Each distinct word of many texts is encoded
    once. Texts with other white space around a space are encoded in one piece. The
    name of a special token in a text gives that token, as is the library's default;
    with ``plain_names`` it is ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_names: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain_names
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # A byte-level vocabulary writes a space as this letter.
        self._opens_word[[number for token, number in vocabulary.items() if token[0] == "Ġ"]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in order as little-endian unsigned 32-bit integers; none for NULL."""
        texts = texts.cast(pa.large_string()).fill_null("")
        for first, last, _, _ in chunks(*text_bytes(texts), _TOGETHER):
            part = texts.slice(first, last - first)
            whole = pc.match_substring_regex(part, _ONE_PIECE)
            split = pc.split_pattern(pc.if_else(whole, "a", part), " ")
            coded = split.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            words = np.concatenate([self._encode([" " + " ".join(distinct[k : k + _WORDS_A_CALL])])[0]
                                    for k in range(0, len(distinct), _WORDS_A_CALL)])
            # What has no space before it stands apart from the words: a text's first word, or a text in one piece.
            alone = self._encode(pc.if_else(whole, part, pc.list_element(split, 0)).to_pylist())
            pool = np.concatenate([words, *alone])
            sizes = np.concatenate([np.diff(np.flatnonzero(self._opens_word[words]), append=len(words)), [len(x) for x in alone]])
            ends = np.cumsum(pc.list_value_length(split).to_numpy())
            piece = coded.indices.to_numpy().copy()
            piece[np.concatenate([[0], ends[:-1]])] = len(distinct) + np.arange(len(alone))
            lengths = sizes[piece]
            places = np.cumsum(lengths)
            shift = ((np.cumsum(sizes) - sizes)[piece] - places + lengths).astype(np.int32)
            ids = pool[np.arange(places[-1], dtype=np.int32) + np.repeat(shift, lengths)].tobytes()
            cuts = [0, *(4 * places[ends - 1]).tolist()]
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))

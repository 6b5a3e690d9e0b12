"""Encode whole texts as token ids using a vocabulary file from the `tokenizers` library."""

from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from callyield.llm.words import (
    WHITESPACE_CASED_TABLE,
    TokenizedTexts,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
)

ID_BYTES = 4
_ID_TYPE = "<u4"
_MAX_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 2048
_WHITESPACE_PROBE_TEXT = " It's  2 o'clock,\tAnn.\r\n\nStill\vtime\ffor tea "


class _Encoder:
    """Encodes texts, caching token ids per word if the tokenizer ignores whitespace.

    The cache holds sorted word hashes, each with the offset of its ids in an append-only buffer.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._whole(_WHITESPACE_PROBE_TEXT) == b"".join(
            map(self._whole, _WHITESPACE_PROBE_TEXT.split())
        )
        self._forget()

    def _forget(self) -> None:
        self._ids, self._hashes = bytearray(), np.empty(0, np.uint64)
        self._starts = self._sizes = np.empty(0, np.int32)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, _ID_TYPE).tobytes()

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        base_offset = len(self._ids) // ID_BYTES
        sizes = []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            self._ids += np.array(encoding.ids, _ID_TYPE).tobytes()
            sizes += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        positions = self._hashes.searchsorted(hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._starts = np.insert(
            self._starts, positions, base_offset + sizes_to_offsets(sizes)[:-1]
        )
        self._sizes = np.insert(self._sizes, positions, sizes)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        if len(self._ids) + 2 * self._hashes.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words = TokenizedTexts(texts, WHITESPACE_CASED_TABLE)
        unique_hashes, first_indices, inverse = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        is_uncached = self._hashes.searchsorted(
            unique_hashes
        ) == self._hashes.searchsorted(unique_hashes, "right")
        self._learn(
            unique_hashes[is_uncached], words.spellings(first_indices[is_uncached])
        )

        cache_indices = self._hashes.searchsorted(unique_hashes)
        starts = self._starts[cache_indices][inverse]
        sizes = self._sizes[cache_indices][inverse]
        ids = np.frombuffer(self._ids, _ID_TYPE)[concat_ranges(starts, sizes)]
        ids_per_text = np.split(ids, sizes_to_offsets(sizes)[words.offsets[1:-1]])
        return pa.array(
            (token_ids.tobytes() for token_ids in ids_per_text), pa.binary()
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: str) -> _Encoder:
    return _Encoder(vocabulary)


def tokenize(df: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Replace `text` with its token `ids`, ending in `eos_id`, and their count `doc_tokens`.

    The ids are little-endian unsigned 32-bit integers. Null text is treated as empty. The tokenizer
    file is broadcast to the executors, so it only needs to exist on the driver.
    """
    vocabulary = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    eos_bytes = np.array(eos_id, _ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> list:
        ids = _get_encoder(broadcast_vocabulary.value).encode(texts.fill_null(""))
        ids = pc.binary_join_element_wise(ids, eos_bytes, b"")
        return [ids, pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES]

    return map_texts(df, encode, "ids binary, doc_tokens bigint")

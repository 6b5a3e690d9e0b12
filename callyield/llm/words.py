"""Vectorized tokenization and token hashing of Arrow batches within a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from callyield.session import distribute_package

_SPACE = 0x20
_CHUNK_BYTES = 512 * 1024
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that maps every separator to a space."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256))


WHITESPACE_CASED_TABLE = _build_translation_table(b" \t\n\v\f\r")
WHITESPACE_UNCASED_TABLE = WHITESPACE_CASED_TABLE.lower()
ALPHANUMERIC_UNCASED_TABLE = _build_translation_table(
    bytes(n for n in range(128) if not chr(n).isalnum())
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` consecutive token hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngrams *= _GOLDEN
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list column. NumPy uint64 is viewed as int64, as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` each, to bound the size of intermediate arrays."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks with about `chunk_bytes` of `text` each."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice]
                for row_slice in iter_chunk_slices(batch["text"], chunk_bytes)
            )


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace `text` with the columns declared in `output_ddl`, computed per chunk by `func`."""
    distribute_package(df.sparkSession)
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            columns = [*chunk.drop_columns("text").columns, *func(chunk["text"])]
            yield pa.record_batch(columns, schema.names)

    return df.mapInArrow(process_batches, schema)


class TokenizedTexts:
    """A tokenized batch of texts. The tokens of text `i` start at index `offsets[i]`."""

    def __init__(
        self, texts: pa.Array, translation_table: bytes = WHITESPACE_UNCASED_TABLE
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        # Prefix each text with a space, and pad with eight more to keep 64-bit reads in bounds.
        self.raw = b" ".join([b"", *encoded.to_pylist(), b" " * 8])
        self.text_starts = sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        self._folded = self.raw.translate(translation_table)
        is_token_byte = np.frombuffer(self._folded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
        self.starts = np.ascontiguousarray(boundaries[::2])
        self.lengths = boundaries[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self, indices: np.ndarray) -> list[str]:
        """Return the original text of the tokens at `indices`."""
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [
            self.raw[start : start + size].decode(errors="replace")
            for start, size in spans
        ]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full token, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(mix64(content) + remaining_bytes.view(np.uint64))

        hashes = hash_blocks(self.starts, self.lengths)
        long_tokens = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_tokens] - 1) // 8
        token_idx = np.repeat(long_tokens, extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        tail_hashes = hash_blocks(
            self.starts[token_idx] + byte_offsets,
            self.lengths[token_idx] - byte_offsets,
        )
        np.add.at(hashes, token_idx, tail_hashes)
        return hashes

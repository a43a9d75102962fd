"""Vectorized word splitting and hashing on raw UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTER_OR_DIGIT = np.array(
    [bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256)]
)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words in a batch of texts, in order, with each word's byte span in ``data`` and source row index."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def text_bytes(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes and their offsets.

    The offsets hold the start of each text, followed by the end of the last one.
    """
    padded = pc.binary_join_element_wise(before, texts, after, "")
    _, offset_buf, data_buf = padded.buffers()
    offsets = np.frombuffer(offset_buf, np.int32, len(texts) + 1)
    return np.frombuffer(data_buf, np.uint8, offsets[-1]), offsets


def split_words(texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> Words:
    """Split texts into maximal runs of bytes flagged in the ``is_word_byte`` lookup table."""
    data, offsets = text_bytes(texts, after=" " * 8)
    boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return Words(data, starts, ends - starts, rows)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a little-endian 64-bit integer."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return windows[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]


def word_hashes(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each full word, processing it in eight-byte chunks."""
    chunk_counts = (words.lengths + 7) // 8
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    word_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    byte_offsets = 8 * (np.arange(len(word_idx)) - first_chunk[word_idx])
    remaining_bytes = words.lengths[word_idx] - byte_offsets
    chunks = leading_bytes(
        words.data, words.starts[word_idx] + byte_offsets, remaining_bytes
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO),
        first_chunk,
    )


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with their counts."""
    return np.unique(values, return_counts=True)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Hash every shingle of ``shingle_size`` consecutive words in each text, ignoring ASCII case.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    row_offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1))
    word_idx = np.arange(len(words.rows))
    remaining_words = row_offsets[words.rows + 1] - word_idx
    hashes = np.pad(word_hashes(words), (0, shingle_size))
    shingles = np.zeros(len(word_idx), np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(
            shingles
            + hashes[offset : offset + len(word_idx)] * (offset < remaining_words)
        )
    is_valid = (remaining_words >= shingle_size) | (word_idx == row_offsets[words.rows])
    return np.split(
        shingles[is_valid],
        np.searchsorted(words.rows[is_valid], np.arange(1, len(texts))),
    )

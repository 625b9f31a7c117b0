"""Vectorized tokenization and word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"

# Number of spaces between concatenated texts, so that no window of up to this many bytes overlaps two texts.
PADDING_BYTES = 16

_GROUP_BYTES = 2**21
_LONG_WORD_BYTES = 48
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_groups(
    texts: pa.Array, group_bytes: int = _GROUP_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield row slices and their UTF-8 texts in groups of about ``group_bytes``, to keep intermediate arrays small.

    Texts are never split, and nulls are returned as empty bytes.
    """
    start, group, size = 0, [], 0
    for end, text in enumerate(texts.cast(pa.large_binary()), 1):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= group_bytes or end == len(texts):
            yield slice(start, end), group
            start, group, size = end, [], 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive span, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class TokenizedTexts:
    """Word offsets for a batch of texts, which are concatenated in ``data`` at the offsets ``text_starts``.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], separators: bytes = WHITESPACE
    ) -> TokenizedTexts:
        data = (b" " * PADDING_BYTES).join([b"", *texts, b""])
        text_starts = (
            lengths_to_offsets([len(text) + PADDING_BYTES for text in texts])
            + PADDING_BYTES
        )
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def read_prefix_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start as a uint64. ``data`` must extend eight bytes past every start."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each span. ``data`` must extend eight bytes past every span."""
    hashes = mix64(read_prefix_bytes(data, starts, lengths)) + lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            mix64(hashes[pending])
            ^ read_prefix_bytes(data, starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for span_idx in pending:
        hashes[span_idx] = xxhash.xxh3_64_intdigest(
            data[starts[span_idx] : starts[span_idx] + lengths[span_idx]]
        )
    return hashes


def shingle_hashes(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's ``width``-word shingles, after lowercasing ASCII letters.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = TokenizedTexts.of([text.lower() for text in texts])
    word_counts = words.counts()
    # Append zeros to each text's word hashes, so that windows never reach the next text and short texts are padded.
    text_offsets = words.bounds[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
    padded_hashes[concat_ranges(text_offsets, word_counts)] = words.hashes()
    window_hashes = padded_hashes[:-width]
    for shift in range(1, width):
        window_hashes = mix64(window_hashes) + padded_hashes[shift : shift - width]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    return [
        window_hashes[start : start + count]
        for start, count in zip(text_offsets.tolist(), shingle_counts.tolist())
    ]

"""Serialize columns to compressed byte strings to avoid per-row overhead in shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from scoretape.llm.words import lengths_to_offsets

_LENGTH_PREFIX_BYTES = 4


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Serialize unsigned 32-bit integers, splitting them into byte planes for better compression."""
    return zstandard.compress(
        np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), level=1
    )


def unpack_numbers(packed: bytes | pa.Buffer) -> np.ndarray:
    byte_matrix = np.empty((zstandard.frame_content_size(packed) // 4, 4), np.uint8)
    with zstandard.ZstdDecompressor().stream_reader(packed) as reader:
        for plane in byte_matrix.T:
            plane[:] = np.frombuffer(reader.read(len(plane)), np.uint8)
    return byte_matrix.view("<u4").ravel()


def pack_strings(strings: pa.Array) -> bytes:
    """Serialize a string array. Nulls are not supported."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings),
        pa.scalar("", strings.type),
    )
    return _prepend_lengths(
        pc.binary_length(strings), zstandard.compress(concatenated[0].as_buffer())
    )


def unpack_strings(packed: bytes) -> pa.LargeStringArray:
    offsets, body = _unpack_offsets_and_body(packed)
    data = pa.py_buffer(zstandard.decompress(body))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )


def pack_lists(lists: pa.ListArray) -> bytes:
    """Serialize lists of 32-bit integers. Nulls are not supported."""
    return _prepend_lengths(
        lists.value_lengths(), pack_numbers(lists.flatten().to_numpy())
    )


def unpack_lists(packed: bytes) -> pa.ListArray:
    offsets, body = _unpack_offsets_and_body(packed)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), unpack_numbers(body).astype(np.int32)
    )


def _prepend_lengths(lengths: pa.Array, body: bytes) -> bytes:
    header = pack_numbers(lengths.to_numpy())
    return len(header).to_bytes(_LENGTH_PREFIX_BYTES) + header + body


def _unpack_offsets_and_body(packed: bytes) -> tuple[np.ndarray, bytes]:
    header_end = _LENGTH_PREFIX_BYTES + int.from_bytes(packed[:_LENGTH_PREFIX_BYTES])
    return (
        lengths_to_offsets(unpack_numbers(packed[_LENGTH_PREFIX_BYTES:header_end])),
        packed[header_end:],
    )

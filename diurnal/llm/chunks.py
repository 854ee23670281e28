"""Deduplicate the text chunks in a batch before encoding, for byte-level tokenizers that split on `SPLIT_PATTERN`."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from diurnal.llm.ragged import flat_bytes, join_lists, list_offsets, to_binaries

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SPACE = ord(" ")
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > SPACE and byte not in MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, calling `encode` once on the distinct chunks of all texts.

    A chunk ends before a space that is followed by non-whitespace. `SPLIT_PATTERN` always starts a new piece there
    and splits each side independently, so the ids are the same as when encoding the whole text.
    """
    data, text_offsets = flat_bytes(texts)
    space_positions = np.flatnonzero(data[:-1] == SPACE)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[text_offsets] = True
    is_trailing_space = is_boundary[space_positions + 1]
    is_boundary[
        space_positions[
            IS_NON_SPACE_LEAD_BYTE[data[space_positions + 1]] & ~is_trailing_space
        ]
    ] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binaries(data, chunk_offsets).view(pa.string()).dictionary_encode()
    return join_lists(
        encode(chunks.dictionary).take(chunks.indices),
        np.searchsorted(chunk_offsets, text_offsets),
    )


def starts_at_chunk_boundary(chunks: pa.StringArray) -> np.ndarray:
    """Return whether each chunk would be split from any preceding text. May be false for a text's first chunk."""
    data, offsets = flat_bytes(chunks)
    starts = offsets[:-1]
    return (
        (np.diff(offsets) > 1)
        & (data[starts] == SPACE)
        & IS_NON_SPACE_LEAD_BYTE[data.take(starts + 1, mode="clip")]
    )


def pack_ids(ids: pa.ListArray, width: int = 4) -> pa.BinaryArray:
    """Serialize each list of ids as little-endian unsigned integers of `width` bytes. Null lists become empty."""
    values = ids.flatten().to_numpy().astype(f"<u{width}")
    return to_binaries(values.view(np.uint8), list_offsets(ids) * width)

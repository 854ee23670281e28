"""Compute the word shingle sets of a batch of texts as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from diurnal.llm.ragged import (
    lengths_to_offsets,
    expand_ranges,
    row_numbers,
    run_starts,
)
from diurnal.llm.words import Words


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words has one shingle, and one with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that short texts still fill one window.
    padded = np.insert(word_hashes[words.codes], words.offsets[1:].repeat(width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, dtype=np.uint64)
    for shift in range(width):
        window_hashes = splitmix64_finalize(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    shingles = window_hashes[
        expand_ranges(lengths_to_offsets(words.lengths + width - 1)[:-1], counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_idx = run_starts(shingles, row_numbers(offsets))
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

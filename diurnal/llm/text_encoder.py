"""Batch text encoding with the `tokenizers` library, using a per-task cache to avoid re-encoding repeated chunks."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from diurnal.llm.chunks import encode_by_chunks, starts_at_chunk_boundary
from diurnal.llm.ragged import flat_bytes, lengths_to_offsets, to_binaries, to_lists
from diurnal.llm.words import positions_in

# Size limit of an encoder's chunk cache. The cache is cleared once it exceeds this.
REMEMBERED_BYTES = 32 * 2**20
# The library has a high per-string overhead, so chunks are concatenated before encoding.
CHUNKS_PER_STRING = 64


class TextEncoder:
    """Tokenizer built from a `tokenizer.json`. Adds no special tokens and encodes any in the input as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._forget()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode(texts)
            if self._token_bytes is None
            else encode_by_chunks(texts, self._recall)
        )

    def _recall(self, chunks: pa.StringArray) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_indices = positions_in(chunks, self._chunks)
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices = np.where(
            cache_indices < 0,
            len(self._chunks) + np.cumsum(cache_indices < 0) - 1,
            cache_indices,
        )
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_together(cache_misses)])
        return self._ids.take(cache_indices)

    def _encode_together(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode concatenated chunks and split the ids by token byte length, as no token spans a chunk boundary."""
        data, offsets = flat_bytes(chunks)
        starts = np.flatnonzero(
            ~starts_at_chunk_boundary(chunks)
            | (np.arange(len(chunks)) % CHUNKS_PER_STRING == 0)
        )
        ids = self._encode(
            to_binaries(data, offsets[np.append(starts, len(chunks))]).view(pa.string())
        ).flatten()
        return to_lists(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [encoding.ids for [encoding] in encodings], pa.list_(pa.int32())
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token id's byte length for a plain byte-level BPE, or None, in which case texts are not chunked."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    return np.bincount(
        list(model["vocab"].values()), list(map(len, model["vocab"]))
    ).astype(np.int64)

"""Detect credentials in text, including inside nested URL, Unicode, base64 and compression encodings.

| Kind | Description |
| --- | --- |
| `assign` | a password, secret, token or API key assigned a value of 6+ characters; the span covers name and value |
| `access` | a cloud access key id: `AKIA` followed by 16 or more uppercase letters and digits |
| `hex` | 24 or more lowercase hexadecimal digits |
| `opaque` | an encoded segment that exceeds the decoding budget, so it cannot be verified as clean |
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from diurnal.llm.batches import Columns, map_text_features
from diurnal.llm.layers import ANY_ENCODING, decode_layers

# Maps each kind to (regex, capture group to check, minimum length of that group).
DETECTORS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
OPAQUE = "opaque"
KINDS = (*DETECTORS, OPAQUE)

# A single regex selects the texts that need a full scan. `access` and `hex` are covered because they also match base64.
PREFILTER_PATTERN = f"{DETECTORS['assign'][0]}|{ANY_ENCODING}"

# Limit on the total size of one text's decoded layers: a fixed budget plus a multiple of the text size.
BUDGET_BYTES = 32 * 2**20
BUDGET_PER_TEXT_BYTE = 16

FINDINGS_SCHEMA = "findings array<struct<kind string, start bigint, end bigint, encodings array<string>>>"


def scan_secrets(docs: DataFrame, budget_bytes: int = BUDGET_BYTES) -> DataFrame:
    """Return `doc_id, findings` for each row, without a shuffle.

    A finding is `kind, start, end, encodings`. Positions are code point offsets in the original text, end exclusive.
    `encodings` lists the layers wrapping the secret, outermost first, and is empty for a plaintext secret. Findings are
    sorted by start, kind and end. Each span is reported once per kind, with the shortest encoding chain that yields it.

    Null or empty texts have no findings, and long texts are scanned in full. Null ids and duplicate rows pass through,
    empty input gives an empty result, and other columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        findings = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts.cast(pa.binary()), PREFILTER_PATTERN)
        ).to_pylist():
            findings[row] = find_secrets(
                texts[row].as_buffer().to_pybytes(), budget_bytes
            )
        return {"findings": findings}

    return map_text_features(docs, scan_batch, FINDINGS_SCHEMA)


def find_secrets(
    text: bytes, budget_bytes: int = BUDGET_BYTES
) -> list[tuple[str, int, int, list[str]]]:
    """Return the findings for a single UTF-8 encoded text."""
    encodings_by_span: dict[tuple[int, int, int], list[str]] = {}
    for layer in decode_layers(text, budget_bytes + BUDGET_PER_TEXT_BYTE * len(text)):
        opaque_spans = [(OPAQUE, 0, len(layer.data))] if layer.cut_short else []
        for kind, *span in (*_iter_detector_matches(layer.data), *opaque_spans):
            start, end = layer.origin(*span)
            encodings_by_span.setdefault(
                (start, KINDS.index(kind), end), layer.encodings()
            )
    if not encodings_by_span:
        return []
    char_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        (
            KINDS[kind_index],
            *char_offsets.searchsorted([start, end]).tolist(),
            encodings,
        )
        for (start, kind_index, end), encodings in sorted(encodings_by_span.items())
    ]


def _iter_detector_matches(data: bytes) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in DETECTORS.items():
        for match in re.finditer(pattern.encode(), data):
            if len(match[group]) >= min_length:
                yield kind, *match.span()

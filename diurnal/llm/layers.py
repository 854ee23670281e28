"""Recursive decoding of nested encodings in a text, with decoded spans mapped back to their source offsets."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import zstandard

# Arrow also evaluates these patterns, so they must only use syntax that both regex engines support.
URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
UNICODE_ESCAPE = (
    r"[\\%]u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U00[0-9A-Fa-f]{6}|\\u\{[0-9A-Fa-f]{1,6}\}|\\[\"'/\\]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|colon|equals|lowbar|period|plus|sol);"
)
# In UTF-8: full-width ASCII (U+FF01 to FF5E); soft hyphen; zero-width space and joiners; word joiner; byte order mark.
OBFUSCATING_CHARS = r"\xEF\xBC[\x81-\xBF]|\xEF\xBD[\x80-\x9E]|\xC2\xAD|\xE2\x80[\x8B-\x8D]|\xE2\x81\xA0|\xEF\xBB\xBF"
BASE64_RUN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
ANY_ENCODING = "|".join((URL_ESCAPE, UNICODE_ESCAPE, OBFUSCATING_CHARS, BASE64_RUN))

WRAPPED_BASE64 = r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+={0,2}"
URL_SAFE_DIGITS = bytes.maketrans(b"-_", b"+/")

# Maps each format's magic-byte pattern to a decompressor that returns at most `limit` bytes.
DECOMPRESSORS: dict[bytes, Callable[[bytes, int], bytes]] = {
    rb"\x1f\x8b\x08|^\x78[\x01\x5e\x9c\xda]": lambda data, limit: zlib.decompressobj(
        47
    ).decompress(data, limit),
    rb"BZh[1-9]1AY&SY": lambda data, limit: bz2.BZ2Decompressor().decompress(
        data, limit
    ),
    rb"\xfd7zXZ\x00": lambda data, limit: lzma.LZMADecompressor(
        memlimit=2**27
    ).decompress(data, limit),
    rb"\x28\xb5\x2f\xfd": lambda data, limit: zstandard.ZstdDecompressor()
    .stream_reader(data)
    .read(limit),
}
DECOMPRESSION_ERRORS = (
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
    OSError,
    EOFError,
)

Span = tuple[int, int]


@dataclass(frozen=True)
class Layer:
    """Bytes decoded from a span of the `parent` layer. `to_parent` maps a span of `data` to its span in the parent.

    `cut_short` is set if the layer exceeds the remaining byte budget, in which case it is not decoded further.
    """

    data: bytes
    encoding: str | None = None
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None
    cut_short: bool = False

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer to the corresponding byte span in the original text."""
        for layer in self._lineage():
            start, end = layer.to_parent(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings that were decoded to produce this layer, outermost first."""
        return [layer.encoding for layer in self._lineage()][::-1]

    def _lineage(self) -> Iterator["Layer"]:
        layer = self
        while layer.parent is not None:
            yield layer
            layer = layer.parent


def decode_layers(data: bytes, budget: int) -> Iterator[Layer]:
    """Yield the original text, then every decoded layer in breadth-first order.

    Layers are deduplicated by content and source span. This breaks cycles, such as an archive that contains itself,
    and merges decodings that commute. Depth is unlimited, but all decoded layers share `budget` bytes to guard against
    decompression bombs. Layers that exceed the remaining budget are still yielded, with `cut_short` set.
    """
    queue, seen = deque([Layer(data)]), set()
    while queue:
        layer = queue.popleft()
        yield layer
        if layer.cut_short:
            continue
        for encoding, decoded, to_parent in _iter_decodings(
            layer.data, lambda: budget + 1
        ):
            key = blake2b(decoded, digest_size=16).digest(), layer.origin(
                *to_parent(0, len(decoded))
            )
            if key not in seen:
                seen.add(key)
                queue.append(
                    Layer(
                        decoded,
                        encoding,
                        layer,
                        to_parent,
                        cut_short=len(decoded) > budget,
                    )
                )
                budget = max(budget - len(decoded), 0)


def _iter_decodings(
    data: bytes, get_limit: Callable[[], int]
) -> Iterator[tuple[str, bytes, Callable[[int, int], Span]]]:
    """Yield the encoding name, non-empty decoded bytes and span mapper for each single-step decoding of `data`."""
    for encoding, pattern, decode in (
        ("url", URL_ESCAPE, lambda escape: bytes.fromhex(escape[1:].decode())),
        ("unicode", f"{UNICODE_ESCAPE}|{OBFUSCATING_CHARS}", _decode_character),
    ):
        if escapes := list(re.finditer(pattern.encode(), data)):
            decoded, to_parent = _decode_escapes(data, escapes, decode)
            if decoded and decoded != data:
                yield encoding, decoded, to_parent

    for pattern in (BASE64_RUN, WRAPPED_BASE64):
        for match in re.finditer(pattern.encode(), data):
            digits = match[0].translate(URL_SAFE_DIGITS, b"=\r\n")
            # Try all four alignments, since unrelated leading characters can shift the 4-character base64 groups.
            for offset in range(4):
                aligned = digits[offset:]
                payload = aligned[:-1] if len(aligned) % 4 == 1 else aligned
                yield "base64", base64.b64decode(
                    payload + b"=="
                ), _constant_span_mapper(match.span())

    for magic, decompress in DECOMPRESSORS.items():
        for header in re.finditer(magic, data):
            try:
                decoded = decompress(memoryview(data)[header.start() :], get_limit())
            except DECOMPRESSION_ERRORS:
                continue
            if decoded:
                yield "compressed", decoded, _constant_span_mapper(
                    (header.start(), len(data))
                )


def _constant_span_mapper(span: Span) -> Callable[[int, int], Span]:
    """Return a mapper that always returns the full `span`, since an encoded block cannot be partially removed."""
    return lambda start, end: span


def _decode_escapes(
    data: bytes, escapes: list[re.Match], decode: Callable[[bytes], bytes]
) -> tuple[bytes, Callable[[int, int], Span]]:
    """Decode escapes inline to preserve the surrounding context, and return the result with its span mapper."""
    bounds = [0, *(bound for escape in escapes for bound in escape.span()), len(data)]
    parts = [data[start:end] for start, end in zip(bounds, bounds[1:], strict=False)]
    parts[1::2] = map(decode, parts[1::2])
    parent_offsets = np.array(bounds)
    decoded_offsets = np.cumsum([0, *map(len, parts)])

    def to_parent(start: int, end: int) -> Span:
        first, last = decoded_offsets.searchsorted([start, end - 1], side="right") - 1
        start = (
            parent_offsets[first]
            if first % 2
            else parent_offsets[first] + start - decoded_offsets[first]
        )
        end = (
            parent_offsets[last + 1]
            if last % 2
            else parent_offsets[last] + end - decoded_offsets[last]
        )
        return int(start), int(end)

    return b"".join(parts), to_parent


def _decode_character(escape: bytes) -> bytes:
    text = escape.decode()
    if text[0] == "&":
        return html.unescape(text).encode()
    if not text.isascii():
        return (
            b""
            if unicodedata.category(text) == "Cf"
            else unicodedata.normalize("NFKC", text).encode()
        )
    if len(text) == 2:
        return escape[1:]
    code_point = int(text[2:].strip("{}"), 16)
    if text[1] == "x":
        return bytes([code_point])
    return chr(min(code_point, 0x10FFFF)).encode(errors="replace")

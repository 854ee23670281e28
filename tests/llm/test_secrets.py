"""Test secret detection through nested encodings. All credentials in this file are fake."""

import base64
import bz2
import gzip
import lzma
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from diurnal.llm import layers
from diurnal.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpora import collect_sorted_by_id, make_documents

SECRET = b"password=made-up-value"
MALFORMED_ENCODING_PREFIXES = [
    b"\x1f\x8b\x08",
    b"\x28\xb5\x2f\xfd",
    b"\\ud800",
    b"&#0;",
    b"\\U00ffffff",
]

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\x{byte:02x}" for byte in data).encode(),
    "base64": base64.b64encode,
    "url-safe base64": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "gzip": lambda data: base64.b64encode(gzip.compress(data)),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data)),
    "zstandard": lambda data: base64.b64encode(zstandard.compress(data)),
}


@settings(deadline=None)
@given(st.lists(st.sampled_from(list(ENCODERS)), max_size=4))
def test_decodes_nested_encodings_and_reports_code_point_offsets(encoder_names):
    encoded = SECRET
    for name in encoder_names:
        encoded = ENCODERS[name](encoded)
    findings = find_secrets("é\U0001f326 ".encode() + encoded + b" end")
    assert ("assign", 3, 3 + len(encoded)) in [finding[:3] for finding in findings]


@settings(deadline=None)
@given(st.lists(st.binary() | st.sampled_from(MALFORMED_ENCODING_PREFIXES)))
def test_tolerates_malformed_encodings(parts):
    text = base64.b64encode(b"".join(parts))
    assert all(0 <= start < end <= len(text) for _, start, end, _ in find_secrets(text))


def test_findings_include_span_and_encoding_layers(spark):
    access_key = "AKIA" + "X" * 16
    multiline_base64 = base64.encodebytes(b"." * 50 + SECRET).decode().strip()
    misaligned_base64 = f"x{base64.b64encode(SECRET).decode()}"
    cases = {
        "token=short token = 'long-enough'": [("assign", "token = 'long-enough", [])],
        f"{access_key[:-1]} {access_key} {'a' * 23} {'a' * 24}": [
            ("access", access_key, []),
            ("hex", "a" * 24, []),
        ],
        "to\u212aen=not-ascii": [],
        "é?a=%20&api_key%253Dmade%252Dup&b": [
            ("assign", "api_key%253Dmade%252Dup", ["url", "url"])
        ],
        '{\\"secret\\": \\"made\\u002dup\\"}': [
            ("assign", 'secret\\": \\"made\\u002dup', ["unicode"])
        ],
        "ｐａｓｓ\u200bwd&#61;made-up!": [
            ("assign", "ｐａｓｓ\u200bwd&#61;made-up", ["unicode"])
        ],
        f"see {misaligned_base64}": [("assign", misaligned_base64, ["base64"])],
        f"attached:\n{multiline_base64}": [("assign", multiline_base64, ["base64"])],
        "filler " * 200_000 + "100%25 token=made-up": [("assign", "token=made-up", [])],
    }
    actual = collect_sorted_by_id(scan_secrets(make_documents(spark, cases)))
    for row, (text, expected) in zip(actual, cases.items(), strict=True):
        assert [
            (kind, text[start:end], encodings)
            for kind, start, end, encodings in row.findings
        ] == expected


def test_nesting_depth_is_unlimited():
    text = b"token%" + b"25" * 200 + b"3Dmade-up"
    assert find_secrets(text)[0] == ("assign", 0, len(text), ["url"] * 201)


def test_recursive_archive_is_decompressed_once(monkeypatch):
    monkeypatch.setitem(
        layers.DECOMPRESSORS, rb"^QUINE", lambda data, max_bytes: bytes(data)
    )
    assert [
        layer.encodings() for layer in layers.decode_layers(b"QUINE", budget=10**9)
    ] == [[], ["compressed"]]


@pytest.mark.parametrize("name", ["gzip", "bzip2", "zstandard"])
def test_decompression_bomb_is_reported_without_hiding_adjacent_secrets(name):
    bomb = ENCODERS[name](b" " * 5_000_000)
    findings = find_secrets(
        bomb + b" " + ENCODERS["base64"](SECRET), budget_bytes=10_000
    )
    assert [finding[:2] for finding in findings] == [
        ("opaque", 0),
        ("assign", len(bomb) + 1),
    ]

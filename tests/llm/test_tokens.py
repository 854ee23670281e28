"""Tests for byte-pair encoding, TFRecord framing and the token store."""

import base64
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from diurnal.llm import text_encoder
from diurnal.llm.byte_bpe import (
    MATRIX_WIDTHS,
    BytePairEncoding,
    decode_documents,
    encode_documents,
)
from diurnal.llm.chunks import SPLIT_PATTERN
from diurnal.llm.framing import CorruptRecordError, crc32c, frame, decode_frames
from diurnal.llm.queries import tokenizer_file
from diurnal.llm.text_encoder import TextEncoder
from diurnal.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TRICKY_TEXTS = st.lists(
    st.text("  \n\t'stler.,!1é日\u00a0\u0085\u2003\u3000\x1c\U0001f326", max_size=30),
    min_size=1,
)


@pytest.fixture(scope="module")
def encodings():
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairEncoding.from_file(path), reference


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store"))
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    docs = make_documents(
        no_coalesce_session, [generate_text(i, i) for i in range(60)]
    ).repartition(3)
    write_token_records(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=70_000)
    return path


def plain_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
    return crc ^ 0xFFFFFFFF


@settings(deadline=None)
@given(TRICKY_TEXTS)
def test_bpe_matches_tiktoken_and_round_trips(encodings, texts):
    encoding, reference = encodings
    ids = encoding.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert encoding.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_bpe_matches_tiktoken_at_and_beyond_matrix_width_boundaries(encodings):
    encoding, reference = encodings
    lengths = [width + extra for width in MATRIX_WIDTHS for extra in (0, 1)] + [20_000]
    texts = [
        text[:n]
        for n in lengths
        for text in ("a" * n, " " * n, generate_text(n, n).replace(" ", ""))
    ]
    assert encoding.encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    encoding = BytePairEncoding(
        SINGLE_BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    actual = encoding.encode(pa.array(["abc", "aaa", "xyz", "xyzz"])).to_pylist()
    assert actual == [[97, 256], [258, 97], [259], [120, 121, 122, 122]]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        BytePairEncoding({b"a": 0})


def test_encode_and_decode_documents_round_trip(spark, encodings):
    decoded_df = decode_documents(
        encode_documents(make_documents(spark, EDGE_CASE_TEXTS), encodings[0]),
        encodings[0],
    )
    assert [row.decoded.decode() for row in collect_sorted_by_id(decoded_df)] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


@settings(deadline=None)
@given(texts=TRICKY_TEXTS)
def test_cached_chunk_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_encoder, "REMEMBERED_BYTES", 2000)
        actual = encoder.encode(pa.array(texts)).to_pylist()
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.binary(max_size=300), min_size=1))
def test_batch_crc32c_matches_scalar_reference(messages):
    assert crc32c(pa.array([b"123456789", *messages])).tolist() == [
        0xE3069283,
        *map(plain_crc32c, messages),
    ]


def test_frame_layout_and_corruption_detection():
    def masked_crc(message):
        crc = plain_crc32c(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    [framed] = frame(pa.array([b"payload"])).to_pylist()
    length = struct.pack("<Q", 7)
    assert framed == length + masked_crc(length) + b"payload" + masked_crc(b"payload")
    assert decode_frames(pa.array([framed])).to_pylist() == [b"payload"]
    # Deliberately corrupt the frame by flipping one bit at each byte offset.
    bit_flipped = [
        framed[:offset] + bytes([framed[offset] ^ 1]) + framed[offset + 1 :]
        for offset in range(len(framed))
    ]
    for corrupted in (*bit_flipped, framed[:-1], b""):
        with pytest.raises(CorruptRecordError):
            decode_frames(pa.array([corrupted]))


def test_sequential_shard_scan_matches_index_in_doc_id_order(spark, store):
    scanned = []
    for file in sorted(Path(store, "records").iterdir()):
        data, offset = file.read_bytes(), 0
        while offset < len(data):
            length, _, doc_id = struct.unpack_from("<QIq", data, offset)
            scanned.append((doc_id, file.name, offset))
            offset += 16 + length
    index = collect_sorted_by_id(read_index(spark, store))
    assert scanned == [
        (row.doc_id, f"part-{row.shard:05d}.tfrecord", row.offset) for row in index
    ]
    assert len(scanned) == 60 and len({row.shard for row in index}) > 1


def test_shuffled_read_preserves_records_and_is_deterministic_per_seed(spark, store):
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(spark, store, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert [(row.doc_id, row.ids[-1]) for row in unshuffled] == [
        (i, 70_000) for i in range(60)
    ]
    assert [row.start for row in unshuffled[1:]] == [
        row.start + len(row.ids) for row in unshuffled[:-1]
    ]
    assert (
        unshuffled != shuffled == same_seed != other_seed
        and sorted(shuffled) == sorted(other_seed) == unshuffled
    )


def test_store_rejects_overwrite_and_truncated_shard_fails_on_read(spark, tmp_path):
    write_args = (
        make_documents(spark, ["some text"]),
        str(tmp_path),
        tokenizer_file("byte_bpe_50k.json"),
        0,
    )
    write_token_records(*write_args)
    with pytest.raises(FileExistsError):
        write_token_records(*write_args)
    [file] = Path(tmp_path, "records").iterdir()
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PythonException, match="do not match"):
        read_token_records(spark, str(tmp_path)).collect()

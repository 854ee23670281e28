"""TFRecord framing for length-delimited records, with checksums vectorised over each batch.

A frame consists of the payload length (8 bytes), the masked CRC-32C of those 8 bytes, the payload, and the masked
CRC-32C of the payload. All integers are little-endian.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from diurnal.llm.ragged import flat_bytes, lengths_to_offsets, to_binaries

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
HEADER_BYTES = LENGTH_BYTES + CHECKSUM_BYTES

CASTAGNOLI_POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
# These four bytes advance an all-zeros register to all ones, the initial value of CRC-32C.
PREAMBLE = bytes.fromhex("54641f64")


class CorruptRecordError(ValueError):
    """Raised when a frame fails length or checksum validation."""


def crc32c(messages: pa.BinaryArray) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A CRC is linear and ignores leading zeros, so messages are left-padded to whole 32-bit words and reduced pairwise
    until one word per message remains. In each pair, the left word is advanced past the bytes of the right one.
    """
    padding = -pc.binary_length(messages).to_numpy() % 4
    prefixes = pa.array([bytes(n) + PREAMBLE for n in range(4)]).take(padding)
    data, offsets = flat_bytes(concatenate(prefixes, messages))
    words = data.view("<u4")
    lengths = np.diff(offsets) // 4
    single_word_table = table = _build_crc_table()
    while len(words) > len(lengths):
        words = np.insert(words, lengths_to_offsets(lengths)[:-1][lengths % 2 == 1], 0)
        words = _advance_crc(words[0::2], table) ^ words[1::2]
        lengths = (lengths + 1) // 2
        table = _advance_crc(table, table)
    return ~_advance_crc(words, single_word_table)


def frame(payloads: pa.BinaryArray) -> pa.BinaryArray:
    lengths = to_fixed_width_binary(pc.binary_length(payloads).to_numpy().astype("<u8"))
    return concatenate(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )


def decode_frames(frames: pa.BinaryArray) -> pa.BinaryArray:
    """Validate each frame's length and both checksums, and return the payloads."""
    payloads = pc.binary_slice(frames, HEADER_BYTES, -CHECKSUM_BYTES)
    n_corrupt = pc.not_equal(frame(payloads), frames).true_count
    if n_corrupt:
        raise CorruptRecordError(
            f"{n_corrupt} of {len(frames)} records do not match their length or checksums"
        )
    return payloads


def concatenate(*parts: pa.BinaryArray) -> pa.BinaryArray:
    return pc.binary_join_element_wise(*parts, b"")


def to_fixed_width_binary(values: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each value."""
    return to_binaries(
        values.view(np.uint8), np.arange(len(values) + 1) * values.itemsize
    )


def _masked_checksums(messages: pa.BinaryArray) -> pa.BinaryArray:
    """Return each CRC rotated and offset, because the unmasked CRC of data that contains its own CRC is constant."""
    crc = crc32c(messages)
    return to_fixed_width_binary(
        ((crc >> 15 | crc << 17) + np.uint32(MASK_DELTA)).astype("<u4")
    )


def _build_crc_table() -> np.ndarray:
    """Build the lookup table that advances a register by 32 zero bits, indexed by byte position and byte value."""
    registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(CASTAGNOLI_POLYNOMIAL)
    return registers


def _advance_crc(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    advanced = np.zeros(registers.shape, dtype=np.uint32)
    for byte_index, row in enumerate(table):
        advanced ^= row.take(registers >> 8 * byte_index & 0xFF)
    return advanced

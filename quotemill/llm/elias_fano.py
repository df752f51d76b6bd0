"""Elias-Fano encoding of a non-decreasing sequence, with random access via select.

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each are stored verbatim. The high
part sets bit ``high + index`` in a bit vector of fewer than ``3n`` bits. The position of every 64th
set bit is also stored, bit-packed at the minimum width. Select scans forward from the preceding
sample and counts set bits, so a full offset table is never stored or built.
"""

import struct

import numpy as np

_HEADER = "<QQB"
_SAMPLE_EVERY = 64

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_SET_BIT = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


def _pack_fields(values: np.ndarray, width: int) -> bytes:
    bits = np.empty((len(values), width), np.uint8)
    for bit in range(width):
        bits[:, bit] = (values >> bit) & 1
    return np.packbits(bits, bitorder="little").tobytes()


def _read_fields(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    values = np.zeros(len(indices), np.uint64)
    for bit in range(width):
        bit_offsets = indices * width + bit
        values |= ((packed[bit_offsets >> 3] >> (bit_offsets & 7)) & 1).astype(
            np.uint64
        ) << bit
    return values


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Values must be in ascending order")
    count = len(values)
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    positions = (values >> low_width).astype(np.int64) + np.arange(count)
    high = np.zeros(positions[-1] + 1 if count else 0, np.uint8)
    high[positions] = 1
    return b"".join(
        [
            struct.pack(_HEADER, count, len(high), low_width),
            _pack_fields(values, low_width),
            np.packbits(high, bitorder="little").tobytes(),
            _pack_fields(positions[::_SAMPLE_EVERY], len(high).bit_length()),
        ]
    )


class EliasFano:
    """Random-access reader for an Elias-Fano encoded sequence."""

    def __init__(self, encoded: bytes) -> None:
        self._count, high_bits, self._low_width = struct.unpack_from(_HEADER, encoded)
        self._sample_width = high_bits.bit_length()
        sizes = [(self._count * self._low_width + 7) // 8, (high_bits + 7) // 8]
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
        self._low, self._high, self._samples = np.split(body, np.cumsum(sizes))

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"The sequence has {self._count} values")
        high = (self._set_bit_positions(indices) - indices).astype(np.uint64)
        return high << self._low_width | _read_fields(
            self._low, self._low_width, indices
        )

    def _set_bit_positions(self, indices: np.ndarray) -> np.ndarray:
        sample = _read_fields(
            self._samples, self._sample_width, indices // _SAMPLE_EVERY
        )
        byte, bit = np.divmod(sample.astype(np.int64), 8)
        to_skip = indices % _SAMPLE_EVERY + np.bitwise_count(
            self._high[byte] & ((1 << bit) - 1)
        )
        pending = np.arange(len(indices))
        while len(pending):
            popcounts = np.bitwise_count(self._high[byte[pending]])
            should_advance = to_skip[pending] >= popcounts
            pending = pending[should_advance]
            to_skip[pending] -= popcounts[should_advance]
            byte[pending] += 1
        return 8 * byte + _NTH_SET_BIT[self._high[byte], to_skip]

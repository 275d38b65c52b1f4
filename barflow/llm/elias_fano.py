"""Elias-Fano encoding of a non-decreasing sequence, with select support (Vigna, "Quasi-succinct indices").

n values up to u take about 2 + log2(u / n) bits each. The low bits of each value are stored verbatim. Value i sets
bit i + (its high bits) in a bit vector, so its high bits can be recovered from the position of the i-th set bit.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Sampling interval for set-bit positions in the select index. The overhead is 1/8 bit per value.
SELECT_STEP = 256

# Header fields: value count, low-bit width, and bit vector length in bytes.
_HEADER = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER)


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=None, bitorder="little")


def _unpack(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    """Compressed non-decreasing sequence of up to a billion unsigned 64-bit integers."""

    size: int
    low_width: int
    samples: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not fall")
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        set_bits = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros((max_value >> low_width) + len(values), np.uint8)
        high[set_bits] = 1
        low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        return cls(
            len(values),
            low_width,
            set_bits[::SELECT_STEP].astype("<u4"),
            _pack(high),
            _pack(low[:, :low_width]),
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices [start, stop), scanning only the bits between the two enclosing samples."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"no values {start} to {stop} among {self.size}")
        if start == stop:
            return np.zeros(0, np.uint64)
        next_sample = (stop - 1) // SELECT_STEP + 1
        start_bit = int(self.samples[start // SELECT_STEP])
        stop_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack(self.high, start_bit, stop_bit))[
                start % SELECT_STEP :
            ][: stop - start]
        )
        high = (set_bits - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self.low_width
        )
        low = _unpack(self.low, start * self.low_width, stop * self.low_width).reshape(
            stop - start, self.low_width
        )
        return high | (low << np.arange(self.low_width, dtype=np.uint64)).sum(axis=1)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.size, self.low_width, len(self.high))
        return b"".join(
            [header, self.samples.tobytes(), self.high.tobytes(), self.low.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        size, low_width, high_bytes = struct.unpack_from(_HEADER, data)
        samples = np.frombuffer(data, "<u4", -(-size // SELECT_STEP), _HEADER_BYTES)
        bits = np.frombuffer(data, np.uint8)[_HEADER_BYTES + samples.nbytes :]
        return cls(size, low_width, samples, bits[:high_bytes], bits[high_bytes:])

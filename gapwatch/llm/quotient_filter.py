"""Exact counters of word phrases in a small space: counting quotient filters.

A phrase is its word ids, packed into one number.  The number is mixed by a
permutation, which spreads phrases evenly and can be undone, and is cut into a
quotient and a remainder.  A filter keeps its phrases in the order of the mixed
numbers, so the quotients need two bits each and only the remainders are
stored.  Nothing is lost: the phrases come back from the filter, with their
exact counts, and two filters merge by merging what they hold in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd factors of the permutation.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

#: Filters are dealt out by this many leading bits at a time.
FAN_BITS = 8

_WORD = 1 << 64


@dataclass(frozen=True)
class Packing:
    """How ``size`` word ids of ``bits`` bits each become one number.

    What does not fit into 64 bits is kept beside it, as a high part.
    """

    size: int
    bits: int

    @property
    def width(self) -> int:
        return min(64, self.size * self.bits)

    def _shifts(self) -> list[int]:
        return [self.bits * i for i in reversed(range(self.size))]

    def pack(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.zeros(len(ids[0]), np.uint64), np.zeros(len(ids[0]), np.uint64)
        for part, shift in zip(ids, self._shifts()):
            part = part.astype(np.uint64)
            if shift < 64:
                low |= part << np.uint64(shift)
            if shift + self.bits > 64:
                high |= part >> np.uint64(64 - shift) if shift < 64 else part << np.uint64(shift - 64)
        return self.mix(low, high), high

    def unpack(self, mixed: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        low, mask = self.unmix(mixed, high), np.uint64((1 << self.bits) - 1)
        out = []
        for shift in self._shifts():
            part = low >> np.uint64(shift) if shift < 64 else high >> np.uint64(shift - 64)
            if shift < 64 < shift + self.bits:
                part = part | high << np.uint64(64 - shift)
            out.append((part & mask).astype(np.int64))
        return out

    def mix(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """A permutation of the low part for each high part."""
        mask, half = np.uint64((1 << self.width) - 1), np.uint64((self.width + 1) // 2)
        low = (low ^ high * np.uint64(FACTORS[1])) & mask
        low = low * np.uint64(FACTORS[0]) & mask
        low ^= low >> half
        return low * np.uint64(FACTORS[1]) & mask

    def unmix(self, mixed: np.ndarray, high: np.ndarray) -> np.ndarray:
        mask, half = np.uint64((1 << self.width) - 1), np.uint64((self.width + 1) // 2)
        first, second = (np.uint64(pow(f, -1, _WORD)) for f in FACTORS)
        low = mixed * second & mask
        low ^= low >> half
        low = low * first & mask
        return (low ^ high * np.uint64(FACTORS[1])) & mask


def merged(mixed: np.ndarray, high: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases in order, each once, with their counts added up."""
    if not len(mixed):
        return mixed, high, counts
    order = np.lexsort((high, mixed)) if high.any() else np.argsort(mixed, kind="stable")
    mixed, high, counts = mixed[order], high[order], counts[order]
    new = np.ones(len(mixed), bool)
    new[1:] = (mixed[1:] != mixed[:-1]) | (high[1:] != high[:-1])
    return mixed[new], high[new], np.add.reduceat(counts, np.flatnonzero(new))


def _layout(entries: int, width: int) -> tuple[int, int]:
    """Bits of the quotient and bytes of the remainder: about a phrase a quotient."""
    rest = -(-max(0, width - max(1, entries).bit_length()) // 8)
    return max(0, width - 8 * rest), rest


def _whole_bytes(values: np.ndarray, size: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]).tobytes()


def _from_bytes(data: bytes, size: int, entries: int) -> np.ndarray:
    out = np.zeros((entries, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(entries, size)
    return out.view("<u8")[:, 0].astype(np.uint64)


def encode(mixed: np.ndarray, high: np.ndarray, counts: np.ndarray, width: int) -> dict:
    """A filter of ordered phrases whose mixed numbers have ``width`` bits left.

    ``runs`` holds, for each quotient, a one for every phrase and then a zero.
    Counts of 255 and more follow the others in full.
    """
    quotient_bits, rest = _layout(len(mixed), width)
    quotients = (mixed >> np.uint64(width - quotient_bits)).astype(np.int64) if quotient_bits else np.zeros(len(mixed), np.int64)
    runs = np.zeros(len(mixed) + (1 << quotient_bits), bool)
    runs[np.arange(len(mixed)) + quotients] = True
    high_bytes = (int(high.max()).bit_length() + 7) // 8 if len(high) else 0
    large = counts >= 255
    return {
        "entries": len(mixed),
        "runs": np.packbits(runs).tobytes(),
        "remainders": _whole_bytes(mixed, rest),
        "high": _whole_bytes(high, high_bytes),
        "counts": np.where(large, 255, counts).astype(np.uint8).tobytes() + counts[large].astype("<i8").tobytes(),
    }


def decode(found: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``encode`` was given."""
    entries = found["entries"]
    quotient_bits, rest = _layout(entries, width)
    runs = np.unpackbits(np.frombuffer(found["runs"], np.uint8), count=entries + (1 << quotient_bits))
    quotients = (np.flatnonzero(runs) - np.arange(entries)).astype(np.uint64)
    mixed = _from_bytes(found["remainders"], rest, entries)
    if quotient_bits:
        mixed |= quotients << np.uint64(width - quotient_bits)
    high = _from_bytes(found["high"], len(found["high"]) // max(1, entries), entries)
    counts = np.frombuffer(found["counts"], np.uint8, entries).astype(np.int64)
    counts[counts == 255] = np.frombuffer(found["counts"], "<i8", offset=entries)
    return mixed, high, counts

"""A counting quotient filter (Pandey et al., 2017), built and merged in bulk.

A fingerprint's high bits are its quotient, which selects its home slot; only the remainder is
stored. Remainders with the same quotient form a sorted run, and runs are stored in quotient order, shifted
right on collision. A fingerprint seen more than once is followed by a counter slot. Three bit
vectors mark occupied quotients, run ends and counter slots.
Scanning the slots from left to right recovers the fingerprints in sorted order, so merging is lossless.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from heliovane.llm.ragged import find_run_starts

# Header fields: remainder bits, bytes per slot and number of slots.
_HEADER_FORMAT = "<BBQ"
_MAX_LOAD_FACTOR = 0.9


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints of up to 63 bits."""

    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, fingerprint_bits: int
    ) -> "CountingQuotientFilter":
        """Build a filter from fingerprints that are ``fingerprint_bits`` wide."""
        return cls._of_sorted(
            *np.unique(fingerprints, return_counts=True), fingerprint_bits
        )

    @classmethod
    def merged(
        cls, filters: Iterable["CountingQuotientFilter"], fingerprint_bits: int
    ) -> "CountingQuotientFilter":
        """Merge filters, summing their counts. The result grows by moving bits from the remainder to the quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        run_starts = find_run_starts(fingerprints[order])
        return cls._of_sorted(
            fingerprints[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
            fingerprint_bits,
        )

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "CountingQuotientFilter":
        entry_ids = np.repeat(np.arange(counts.size), 1 + (counts > 1))
        is_counter = np.diff(entry_ids, prepend=-1) == 0
        quotient_bits = min(
            int(entry_ids.size / _MAX_LOAD_FACTOR).bit_length(), fingerprint_bits
        )
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = fingerprints[entry_ids] >> remainder_bits
        remainders = fingerprints[entry_ids] & (1 << remainder_bits) - 1
        ranks = np.arange(entry_ids.size)
        slot_indices = np.maximum.accumulate(quotients - ranks) + ranks

        n_slots = max(1 << quotient_bits, slot_indices.max(initial=0) + 1)
        cqf = cls(
            remainder_bits, np.zeros(n_slots, "<i8"), *np.zeros((3, n_slots), bool)
        )
        cqf.slots[slot_indices] = np.where(is_counter, counts[entry_ids], remainders)
        cqf.occupied[quotients] = True
        cqf.ends_run[slot_indices] = np.diff(quotients, append=-1) != 0
        cqf.is_counter[slot_indices] = is_counter
        return cqf

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        runs_ended = np.cumsum(self.ends_run) - self.ends_run
        slot_indices = np.flatnonzero(
            (np.cumsum(self.occupied) > runs_ended) & ~self.is_counter
        )
        quotients = np.flatnonzero(self.occupied)[runs_ended[slot_indices]]
        counters = np.append(np.where(self.is_counter, self.slots, 1), 1)
        return (
            quotients << self.remainder_bits | self.slots[slot_indices],
            counters[slot_indices + 1],
        )

    def to_bytes(self) -> bytes:
        """Serialise the filter using the fewest bytes per slot that fit its largest value."""
        bytes_per_slot = -(-int(self.slots.max()).bit_length() // 8)
        bit_vectors = np.packbits(
            np.concatenate([self.occupied, self.ends_run, self.is_counter])
        )
        slots = self.slots.view(np.uint8).reshape(-1, 8)[:, :bytes_per_slot]
        return (
            struct.pack(
                _HEADER_FORMAT, self.remainder_bits, bytes_per_slot, self.slots.size
            )
            + slots.tobytes()
            + bit_vectors.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        """Deserialise a filter written by :meth:`to_bytes`."""
        remainder_bits, bytes_per_slot, n_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, :bytes_per_slot] = body[: n_slots * bytes_per_slot].reshape(
            n_slots, bytes_per_slot
        )
        bit_vectors = (
            np.unpackbits(body[n_slots * bytes_per_slot :], count=3 * n_slots)
            .view(bool)
            .reshape(3, n_slots)
        )
        return cls(remainder_bits, slots.view("<i8").ravel(), *bit_vectors)

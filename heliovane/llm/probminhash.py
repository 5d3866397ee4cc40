"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash sketches that estimate it.

The similarity follows Moulton and Jiang (2018) and the sketch follows Ertl (2020). When all
weights are equal, the measure reduces to the standard Jaccard similarity.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from heliovane.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    find_run_starts,
)
from heliovane.llm.words import (
    WordBatch,
    hash_words,
    hash_ngrams,
    random_bits,
    splitmix64_finalise,
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

_COLUMNS_PER_PRODUCT = 1_024

# Exceeds the worst-case float32 rounding error of a sum over _COLUMNS_PER_PRODUCT columns.
_ROUNDING_MARGIN = 1e-3


@dataclass(frozen=True)
class Shingles:
    """Sorted distinct shingle hashes and their counts for each text in a batch."""

    keys: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], shingle_words: int) -> "Shingles":
        """Build shingles of ``shingle_words`` consecutive words.

        A shorter text yields a single shingle from its words, or from its raw bytes if it has no words.
        """
        words = WordBatch(texts)
        vocabulary, codes = words.encoded()
        padded_offsets = lengths_to_offsets(np.maximum(words.counts, shingle_words))
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        hashes[concat_ranges(padded_offsets[:-1], words.counts)] = hash_words(
            vocabulary
        )[codes]
        for text_id in np.flatnonzero(words.counts == 0):
            hashes[padded_offsets[text_id]] = xxhash.xxh3_64_intdigest(texts[text_id])

        n_shingles = np.diff(padded_offsets) - shingle_words + 1
        keys = hash_ngrams(hashes, shingle_words)[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ]
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            keys[start:end].sort()
        run_starts = find_run_starts(keys, offsets_to_row_ids(offsets))
        return cls(
            keys[run_starts],
            np.diff(run_starts, append=keys.size),
            np.searchsorted(run_starts, offsets),
        )

    def weights(self) -> np.ndarray:
        """Return sublinear weights, ``1 + ln(count)``, so that heavily repeated lines don't dominate."""
        return 1 + np.log(self.counts)

    def shares(self) -> np.ndarray:
        """Return the weights normalised to sum to 1 within each text."""
        weights = self.weights()
        return weights / np.repeat(
            np.add.reduceat(weights, self.bounds[:-1]), np.diff(self.bounds)
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each text's weighted shingles."""
        salted_keys = self.keys + splitmix64_finalise(self.counts.astype(np.uint64))
        return [
            xxhash.xxh3_128_digest(salted_keys[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``n_registers`` registers for each text.

    The chance that two texts agree in a register equals their probability Jaccard similarity.

    Each shingle drives a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random registers. A register keeps the shingle that arrives first, and a process
    stops once its time exceeds that of every register of its text. Each arrival packs its time into the high
    32 bits and part of the shingle hash into the low 32 bits, so a single integer minimum tracks both.
    """
    keys = shingles.keys
    weights = shingles.weights()
    text_ids = offsets_to_row_ids(shingles.bounds)
    registers = np.full(
        (shingles.bounds.size - 1, n_registers), np.iinfo(np.uint64).max, np.uint64
    )
    elapsed, n_drawn = np.zeros(keys.size), 0
    while keys.size:
        batch_size = 1 + n_drawn // 3
        bits = random_bits(keys, n_drawn, batch_size)
        waits = -np.log(((bits >> 32) + 0.5) / 2**32)
        waits[0] += elapsed
        cumulative_waits = np.cumsum(waits, axis=0) if batch_size > 1 else waits
        times = (cumulative_waits / weights).astype(np.float32).view(np.uint32)
        arrivals = times.astype(np.uint64) << 32 | keys & _LOW_32_BITS_MASK
        register_indices = text_ids * n_registers + (
            (bits & _LOW_32_BITS_MASK) * n_registers >> 32
        ).astype(np.int64)
        np.minimum.at(registers.ravel(), register_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[text_ids])
        keys = keys[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = cumulative_waits[-1, active]
        n_drawn += batch_size
    return registers & _LOW_32_BITS_MASK


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each text's bands of ``band_size`` registers to 64-bit LSH bucket keys."""
    bands = registers.reshape(len(registers), -1, band_size)
    keys = splitmix64_finalise(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for column in range(band_size):
        keys = splitmix64_finalise(keys + bands[:, :, column])
    return keys.view(np.int64)


def similarity_bounds(shingles: Shingles, probes: np.ndarray) -> np.ndarray:
    """Compute an upper bound on the similarity between each text in ``probes`` and every other text.

    The bound is derived from the fraction of each text's weight on the shingles the pair shares. These fractions
    are products of the text-by-shingle matrix, which only needs shingles that occur in more than one text.
    """
    order = np.argsort(shingles.keys, kind="stable")
    doc_frequencies = np.diff(find_run_starts(shingles.keys[order]), append=order.size)
    order = order[np.repeat(doc_frequencies > 1, doc_frequencies)]
    offsets = lengths_to_offsets(doc_frequencies[doc_frequencies > 1])
    text_ids = offsets_to_row_ids(shingles.bounds)[order]
    columns = offsets_to_row_ids(offsets)
    weights = shingles.shares()[order]

    probe_overlap, other_overlap = np.zeros((2, probes.size, shingles.bounds.size - 1))
    for start, end in pairwise([*offsets[:-1:_COLUMNS_PER_PRODUCT], offsets[-1]]):
        matrix = np.zeros(
            (probe_overlap.shape[1], columns[end - 1] - columns[start] + 1), np.float32
        )
        matrix[text_ids[start:end], columns[start:end] - columns[start]] = weights[
            start:end
        ]
        indicator = np.sign(matrix)
        probe_overlap += matrix[probes] @ indicator.T
        other_overlap += indicator[probes] @ matrix.T
    return (
        probe_overlap
        * other_overlap
        / np.maximum(
            probe_overlap + other_overlap - probe_overlap * other_overlap,
            _ROUNDING_MARGIN,
        )
        + _ROUNDING_MARGIN
    )


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact similarity of two texts from the normalised weights of their common shingles.

    Each common shingle ``i`` contributes ``1 / sum(max(left[j] / left[i], right[j] / right[i]))`` over all
    shingles ``j``. Sorting by ``left / right`` splits this into a suffix sum on one side and a prefix sum on the other.
    """
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_sum = 1 - np.cumsum(left)
    right_prefix_sum = 1 - right.sum() + np.cumsum(right)
    return float(np.sum(1 / (left_suffix_sum / left + right_prefix_sum / right)))

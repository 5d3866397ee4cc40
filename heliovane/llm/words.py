"""Vectorised word tokenisation for batches of texts, with no per-word Python loop.

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from heliovane.llm.ragged import lengths_to_offsets

SPACE = ord(" ")

CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
"""UTF-8 translation table that lowercases ASCII letters and maps non-word bytes to spaces."""

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """A tokenised batch of UTF-8 texts, with words indexed across the whole batch.

    ``raw`` holds the newline-terminated texts, starting at the byte offsets in ``text_starts``. Word
    ``i`` is ``raw[starts[i]:ends[i]]``, and text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    ``normalised`` holds the case-folded words, each followed by one space, starting at ``offsets``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.raw = b"\n".join([*texts, b""])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        case_folded = np.frombuffer(self.raw.translate(CASE_FOLD_TABLE), np.uint8)
        keep_mask = case_folded != SPACE
        word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        keep_mask[self.ends] = True
        self.normalised = case_folded[keep_mask].tobytes()
        self.offsets = lengths_to_offsets(self.ends - self.starts + 1)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def encoded(
        self, word_indices: np.ndarray | None = None
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode all words, or those at ``word_indices``. Return the vocabulary and indices into it."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.normalised)]
        words = pa.Array.from_buffers(pa.large_binary(), self.starts.size, buffers)
        encoded_words = (
            words if word_indices is None else words.take(word_indices)
        ).dictionary_encode()
        return (
            pc.binary_slice(encoded_words.dictionary, 0, -1),
            encoded_words.indices.to_numpy(),
        )


def split_words(text: str) -> list[bytes]:
    """Split a single short text into case-folded words."""
    return text.encode().translate(CASE_FOLD_TABLE).split()


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, words.size)


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_bits(seeds: np.ndarray, start: int, count: int) -> np.ndarray:
    """Generate ``count`` rows of 64-bit values from each seed's SplitMix64 stream, beginning at draw ``start``."""
    increments = (
        np.arange(start + 1, start + count + 1, dtype=np.uint64) * _ODD_MULTIPLIER
    )
    return splitmix64_finalise(increments[:, None] + seeds)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` consecutive values."""
    n_ngrams = max(hashes.size - length + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(length):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return splitmix64_finalise(ngram_hashes)

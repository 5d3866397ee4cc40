"""Licence notice detection using a positional index of each template's rarest words.

Only the highest-IDF words of each template are indexed as anchors, just enough of them that every
possible match contains at least one. An anchor found in a document implies a candidate start position.
The template's remaining words are then looked up at their offsets from that start, and its key
phrases are verified.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import (
    map_chunks,
    apply_text_udf,
    text_bytes,
    to_bytes_list,
    with_struct_fields,
)
from heliovane.llm.license_templates import FAMILY_PHRASES, NOTICES, LicenseTemplate
from heliovane.llm.ragged import to_list_array, lengths_to_offsets, find_run_starts
from heliovane.llm.words import WordBatch, split_words

_MATCHES_SCHEMA = "n_words long, matches array<struct<label:string,template:int,start:long,coverage:double>>"
_TOLERANCE = 1e-9


def _any_within(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, starts) < np.searchsorted(positions, ends)


class _Postings:
    """Positional inverted index of the licence vocabulary over a batch of texts."""

    def __init__(self, texts: list[bytes], vocabulary: Sequence[bytes]):
        self.words = WordBatch(texts)
        distinct_words, codes = self.words.encoded()
        word_ids = (
            pc.index_in(distinct_words, pa.array(vocabulary, pa.large_binary()))
            .fill_null(-1)
            .to_numpy()[codes]
        )
        in_vocabulary = np.flatnonzero(word_ids >= 0)
        self._positions = in_vocabulary[
            np.argsort(word_ids[in_vocabulary], kind="stable")
        ]
        self._bounds = lengths_to_offsets(
            np.bincount(word_ids[in_vocabulary], minlength=len(vocabulary))
        )

    def of(self, word_id: int) -> np.ndarray:
        """Return the positions of a word in ascending order."""
        return self._positions[self._bounds[word_id] : self._bounds[word_id + 1]]

    def of_phrase(self, phrase: Sequence[int]) -> np.ndarray:
        """Return the start positions of an exact phrase in ascending order."""
        starts = self.of(phrase[0])
        for offset, word_id in enumerate(phrase[1:], 1):
            starts = starts[
                _any_within(self.of(word_id), starts + offset, starts + offset + 1)
            ]
        return starts


@dataclass(frozen=True)
class _Indexed:
    """A template encoded as word ids, with normalised IDF weights and the offsets of its anchor words."""

    template: LicenseTemplate
    words: list[int]
    key_phrases: list[list[int]]
    shares: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(
        cls, template: LicenseTemplate, word_to_id: Mapping[bytes, int], idf: np.ndarray
    ) -> "_Indexed":
        texts = (template.text, *template.key_phrases)
        word_ids, *key_phrases = (
            [word_to_id[word] for word in split_words(text)] for text in texts
        )
        weights = idf[word_ids] / idf[word_ids].sum()
        rarest_first = np.argsort(-weights, kind="stable")
        n_skippable = np.searchsorted(
            np.cumsum(weights[rarest_first]), 1 - template.min_coverage + _TOLERANCE
        )
        return cls(
            template, word_ids, key_phrases, weights, rarest_first[: n_skippable + 1]
        )

    def _proposals(self, postings: _Postings) -> np.ndarray:
        """Return the distinct (text index, start position) candidates implied by anchor hits."""
        hits = [(postings.of(self.words[anchor]), anchor) for anchor in self.anchors]
        return np.unique(
            np.hstack(
                [
                    [postings.words.text_of(positions), positions - anchor]
                    for positions, anchor in hits
                ]
            ),
            axis=1,
        )

    def matches(self, postings: _Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset within the text and coverage of every match."""
        text_ids, starts = self._proposals(postings)
        if not text_ids.size:
            return text_ids, starts, np.empty(0)
        text_starts = postings.words.bounds[text_ids]
        text_ends = postings.words.bounds[text_ids + 1]
        slack = self.template.slack

        coverage = np.zeros(text_ids.size)
        exact_hits = np.zeros(text_ids.size)
        for offset, (word_id, weight) in enumerate(zip(self.words, self.shares)):
            expected = starts + offset
            positions = postings.of(word_id)
            coverage += weight * _any_within(
                positions,
                np.maximum(expected - slack, text_starts),
                np.minimum(expected + slack + 1, text_ends),
            )
            exact_hits += _any_within(
                positions,
                np.maximum(expected, text_starts),
                np.minimum(expected + 1, text_ends),
            )
        is_match = coverage >= self.template.min_coverage - _TOLERANCE
        for phrase in self.key_phrases if is_match.any() else ():
            last_starts = np.minimum(starts + len(self.words) + slack, text_ends) - len(
                phrase
            )
            is_match &= _any_within(
                postings.of_phrase(phrase),
                np.maximum(starts - slack, text_starts),
                last_starts + 1,
            )

        # A reworded passage yields several nearby candidate starts; keep only the best-scoring one.
        matched = np.flatnonzero(is_match)
        is_new_passage = np.ones(matched.size, bool)
        is_new_passage[1:] = (np.diff(text_ids[matched]) > 0) | (
            np.diff(starts[matched]) > 2 * slack
        )
        passage_ids = np.cumsum(is_new_passage)
        best = matched[
            np.lexsort((-exact_hits[matched], -coverage[matched], passage_ids))
        ][find_run_starts(passage_ids)]
        return (
            text_ids[best],
            np.maximum(starts - text_starts, 0)[best],
            np.round(coverage[best], 9),
        )


def _iter_template_words(templates: Sequence[LicenseTemplate]) -> Iterator[bytes]:
    for template in templates:
        for text in (template.text, *template.key_phrases):
            if not (words := split_words(text)):
                raise ValueError(f"a text or key phrase without words: {template}")
            yield from words


def _compute_idf(docs: DataFrame, vocabulary: Sequence[bytes]) -> np.ndarray:
    """Compute each licence word's smoothed IDF over all documents. The collect is bounded by the vocabulary size."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> tuple:
        postings = _Postings(to_bytes_list(batch["text"]), vocabulary)
        counts = [
            find_run_starts(postings.words.text_of(postings.of(word_id))).size
            for word_id in range(len(vocabulary))
        ]
        return np.arange(len(vocabulary) + 1), [*counts, batch.num_rows]

    partial_counts = map_chunks(
        docs.select(text_bytes()), count_doc_frequencies, "word long, n_docs long"
    )
    totals = dict(partial_counts.groupBy("word").agg(F.sum("n_docs")).collect())
    *doc_frequencies, n_docs = (
        totals.get(word_id, 0) for word_id in range(len(vocabulary) + 1)
    )
    return 1 + np.log((1 + n_docs) / (1 + np.array(doc_frequencies)))


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = FAMILY_PHRASES + NOTICES
) -> DataFrame:
    """Scan each row's full text for licence templates, adding ``n_words`` and ``matches`` columns.

    Each match holds the template's ``label``, its index in ``templates`` (``template``), the zero-based word
    offset ``start``, and ``coverage``, the fraction of the template's IDF weight that matched. Matches are sorted
    by start and template, and overlapping matches are kept. Null or empty texts have no words and no matches, and
    duplicate rows get identical results. Texts are read twice, first to compute the IDF, and are never shuffled.
    """
    if not templates:
        raise ValueError("no templates")
    vocabulary = sorted(set(_iter_template_words(templates)))
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    idf = _compute_idf(docs, vocabulary)
    index = [_Indexed.of(template, word_to_id, idf) for template in templates]
    labels = np.array([template.label for template in templates], object)

    def scan_batch(texts: list[bytes]) -> tuple:
        postings = _Postings(texts, vocabulary)
        template_matches = [entry.matches(postings) for entry in index]
        template_ids = np.repeat(
            np.arange(len(index), dtype=np.int32),
            [text_ids.size for text_ids, _, _ in template_matches],
        )
        text_ids, starts, coverage = map(np.concatenate, zip(*template_matches))
        order = np.lexsort((template_ids, starts, text_ids))
        fields = [
            pa.array(labels[template_ids], pa.string()),
            template_ids,
            starts,
            coverage,
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["label", "template", "start", "coverage"]
        ).take(order)
        return postings.words.counts, to_list_array(
            matches, lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        )

    return with_struct_fields(docs, apply_text_udf(scan_batch, _MATCHES_SCHEMA))

"""Language identification by cross-parsing entropy.

Each language is modelled by a suffix automaton built from labelled text. A document is greedily parsed into
the longest phrases the automaton matches, and the language that needs the fewest phrases is predicted.
"""

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliovane.llm.frames import (
    apply_text_udf,
    text_bytes,
    to_bytes_list,
    whole_text,
    with_struct_fields,
)
from heliovane.llm.ragged import lengths_to_offsets, offsets_to_row_ids
from heliovane.llm.suffix_automaton import PADDING, CrossParser, suffix_automaton
from heliovane.llm.words import WordBatch

UNDETERMINED = "und"

WINDOW_BYTES = 512
"""The full text is parsed in windows of this size. Each window starts a new phrase, regardless of language."""

_SNIPPET_PATTERN = re.compile(rb".{1,128}", re.DOTALL)

# Approximate number of bits to encode a phrase's length, in addition to its pointer into the reference.
_LENGTH_BITS = 8


def _sample_reference_text(texts: list[bytes], max_bytes: int) -> bytes:
    """Sample up to ``max_bytes`` bytes of distinct snippets from across the texts, in hash order."""
    snippets = {
        snippet
        for text in texts
        for snippet in _SNIPPET_PATTERN.findall(WordBatch([text]).normalised)
    }
    return b"".join(sorted(snippets, key=xxhash.xxh3_64_intdigest))[:max_bytes]


def build_language_references(
    labelled_docs: DataFrame,
    sample_rows: int = 400,
    reference_bytes: int = 1 << 16,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a normalised reference text for each ``lang``, ignoring rows with no label or no letters.

    At most ``sample_rows`` documents per language are sampled by hash, and up to ``reference_bytes`` bytes
    are taken from them. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & whole_text().rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        F.col("lang").cast("string").alias("lang"), "doc_id", text_bytes()
    )
    doc_counts = dict(
        valid_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"more than {max_languages} values of lang")
    if not doc_counts:
        return {}

    # Downsample map-side so that only about twice the sample size is shuffled and ranked.
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, n_docs in doc_counts.items()
            for value in (lang, 2 * sample_rows / n_docs)
        )
    )
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / (1 << 53)
    sample = (
        valid_docs.filter(sample_key < fractions[F.col("lang")])
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
        )
        .filter(F.col("rank") <= sample_rows)
        .select("lang", "text")
    )

    def build_reference(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "lang": group["lang"][:1],
                "reference": [
                    _sample_reference_text(
                        to_bytes_list(group["text"]), reference_bytes
                    )
                ],
            }
        )

    references = (
        sample.groupBy("lang")
        .applyInArrow(build_reference, "lang string, reference binary")
        .collect()
    )
    return {lang: bytes(reference) for lang, reference in sorted(references)}


def _estimate_table_bytes(reference: bytes) -> int:
    """Return an upper bound on parser size, given under two states per reference byte and four bytes per transition."""
    return 8 * len(reference) * (len(set(reference)) + 2)


def _build_window_matrix(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a matrix of normalised text with one window per column, each window's text index, and each text's length."""
    text_offsets = words.offsets[words.bounds]
    lengths = np.diff(text_offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    padded = b"".join(
        words.normalised[start:end].ljust(n_windows * WINDOW_BYTES, bytes([PADDING]))
        for start, end, n_windows in zip(
            text_offsets[:-1].tolist(),
            text_offsets[1:].tolist(),
            window_counts.tolist(),
        )
    )
    matrix = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
    return (
        np.ascontiguousarray(matrix.T),
        offsets_to_row_ids(lengths_to_offsets(window_counts)),
        lengths,
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def identify_languages(
    docs: DataFrame, references: Mapping[str, bytes], max_model_bytes: int = 1 << 30
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to each row, based only on its full text.

    Phrase counts are normalised to a cross entropy, ``bits_per_byte``. Each phrase costs a pointer into the
    language's reference plus a length, which corrects the bias towards longer references. ``score`` is the best
    language's relative margin in bits over the second best, from 0 to 1. It is near 0 for an even mix of
    languages or a language with no reference. Ties resolve to the first label in sort order, with score 0.

    Text that is null or has no letters gets ``und`` with score 0 and null bits, as does every text if ``references``
    is empty. Duplicate rows get the same result. The automata are broadcast, so there is no shuffle.
    Raises ``ValueError`` if their transition tables could exceed ``max_model_bytes`` in a task.
    """
    if not references:
        null_bits = F.lit(None).cast("double")
        return docs.withColumns(
            {
                "lang_pred": F.lit(UNDETERMINED),
                "score": F.lit(0.0),
                "bits_per_byte": null_bits,
            }
        )
    references = dict(sorted(references.items()))
    if sum(map(_estimate_table_bytes, references.values())) > max_model_bytes:
        raise ValueError(
            "the automata are too large; learn them with fewer reference_bytes"
        )
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        [*map(suffix_automaton, references.values())]
    )
    parsers: list[CrossParser] = []
    labels = np.array([*references, UNDETERMINED], object)
    bits_per_phrase = (
        np.log2([max(len(text), 1) for text in references.values()]) + _LENGTH_BITS
    )

    def predict_languages(texts: list[bytes]) -> tuple:
        if not parsers:
            parsers.extend(map(CrossParser.of, broadcast_automata.value))
        windows, text_idx, lengths = _build_window_matrix(WordBatch(texts))
        bits_per_byte = np.empty((bits_per_phrase.size, len(texts)))
        for lang_idx, parser in enumerate(parsers):
            phrase_counts = np.bincount(
                text_idx, parser.count_phrases(windows), len(texts)
            )
            bits_per_byte[lang_idx] = (
                phrase_counts / np.maximum(lengths, 1) * bits_per_phrase[lang_idx]
            )
        is_undetermined = ~np.array([*map(_has_letter, texts)])
        # Add a no-match baseline (one phrase per byte at the minimum phrase cost) as a candidate for second best.
        candidate_bits = np.vstack(
            [bits_per_byte, np.full(len(texts), bits_per_phrase.min())]
        )
        best, second_best = np.sort(
            np.where(is_undetermined, 1.0, candidate_bits), axis=0
        )[:2]
        return (
            labels[np.where(is_undetermined, -1, bits_per_byte.argmin(axis=0))],
            1 - best / second_best,
            pa.array(best, mask=is_undetermined),
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            predict_languages, "lang_pred string, score double, bits_per_byte double"
        ),
    )

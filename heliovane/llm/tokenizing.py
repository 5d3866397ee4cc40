"""Token ids of whole texts from a ``tokenizers`` vocabulary, encoding a repeated word only once where that is exact."""

import json
import string
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from heliovane.llm.ragged import lengths_to_offsets, pack_sequences, concat_ranges

# The steps of a tokenizer that drops white space and ends a token where letters or digits meet punctuation.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_BLANK, _PUNCTUATION, _OTHER = range(3)
_WHITESPACE_CHARS = " \t\n\r"
_PUNCTUATION_CHARS = '!"#$%&()*+,-./:;=?@[\\]^`{}~'
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if char in _WHITESPACE_CHARS
        else _PUNCTUATION if char in _PUNCTUATION_CHARS else _OTHER
    )
    for char in map(chr, range(256))
)

# The Latin, Greek and Cyrillic letters lie below this code point. None of them combines with its neighbour.
_END_OF_PLAIN_LETTERS = 0x530

_WORDS_PER_STEP = 2_000

# In a spelled word, this takes the place of every character that isn't a plain letter.
_NON_PLAIN_MARKER = "?"


def _is_split_safe(special_token: dict) -> bool:
    """Whether a special token is neither cut apart nor taken for a plain word."""
    text = special_token["content"]
    return not (
        special_token["normalized"]
        or text.isalpha()
        or {*text} & {*_WHITESPACE_CHARS, *_PUNCTUATION_CHARS}
    )


def is_word_level(definition: str) -> bool:
    """Whether a tokenizer gives a text the ids of its words, encoded one by one."""
    parts = json.loads(definition)
    return (
        all(parts[step] == expected for step, expected in _WORD_LEVEL_STEPS.items())
        and not parts["model"].get("dropout")
        and all(map(_is_split_safe, parts["added_tokens"]))
    )


def _flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(sequences), np.uint32), np.array(
        [*map(len, sequences)], np.int64
    )


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _encode_one(self, text: str) -> list[int]:
        """One text per call, so that the library keeps no other cores busy than the task's own."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(
        self, portions: Iterable[list[bytes]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each portion of texts, the ids of all of them and the bounds of each one's."""
        for texts in portions:
            ids, lengths = _flatten_sequences(
                [self._encode_one(text.decode(errors="replace")) for text in texts]
            )
            yield ids, lengths_to_offsets(lengths)


def _pre_tokenize(
    texts: list[bytes], ends_word: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Cut at ASCII blanks and before punctuation that follows a word: all words, and the bounds of each text's."""
    raw = b"\n".join([b"", *texts, b""])
    kinds = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
    solid = kinds != _BLANK
    seam = kinds[1:] == _PUNCTUATION
    before_marks = np.flatnonzero(seam)
    data = np.frombuffer(raw, np.uint8)
    seam[before_marks] = ends_word[data[before_marks - 1], data[before_marks]]
    starts = np.flatnonzero((solid[1:] > solid[:-1]) | seam)
    ends = np.flatnonzero((solid[1:] < solid[:-1]) | seam)
    words = pack_sequences(
        np.frombuffer(raw.translate(None, _WHITESPACE_CHARS.encode()), np.uint8),
        lengths_to_offsets(ends - starts),
    )
    return words, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )


def _build_plain_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """How the tokenizer spells each plain letter for its model, by code point."""
    letters = filter(str.isalpha, map(chr, range(_END_OF_PLAIN_LETTERS)))
    normalised = (
        (letter, tokenizer.normalizer.normalize_str(letter)) for letter in letters
    )
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        ord(letter): split(form)[0][0] for letter, form in normalised if form.isalpha()
    }


def _build_word_end_table(letters: Iterable[int]) -> np.ndarray:
    """For every two bytes, whether they end with an ASCII digit or one of these letters, which take two at most."""
    ends_word = np.zeros((256, 256), bool)
    for code in [*letters, *string.digits.encode()]:
        *lead, last = chr(code).encode()
        ends_word[lead or slice(None), last] = True
    return ends_word


def _build_code_point_table(letters: dict[int, str]) -> np.ndarray:
    """Per code point, those that spell it, filled up with zeros. The last row stands for all higher ones."""
    forms = letters | {ord("\n"): "\n"}
    table = np.array(
        [
            forms.get(code, _NON_PLAIN_MARKER)
            for code in range(_END_OF_PLAIN_LETTERS + 1)
        ]
    )
    return table.view(np.uint32).reshape(table.size, -1).astype("<u2")


class WordEncoder(TextEncoder):
    """The same ids for a tokenizer that :func:`is_word_level`, with each distinct word of a call encoded once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        letters = _build_plain_letter_map(self._tokenizer)
        self._spelling = _build_code_point_table(letters)
        self._ends_word = _build_word_end_table(letters)

    def _spelled(self, lines: str) -> str:
        forms = self._spelling.take(
            np.frombuffer(lines.encode("utf-32-le"), "<u4"), axis=0, mode="clip"
        ).ravel()
        return forms.compress(forms > 0).tobytes().decode("utf-16-le")

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """A word of plain letters reaches the model in one piece, so the costly steps before that are skipped."""
        lines = b"\n".join([*words.to_numpy(zero_copy_only=False), b""]).decode(
            errors="replace"
        )
        tokenize = self._tokenizer.model.tokenize
        return _flatten_sequences(
            [
                (
                    self._encode_one(word)
                    if _NON_PLAIN_MARKER in spelled
                    else [token.id for token in tokenize(spelled)]
                )
                for word, spelled in zip(
                    lines.split("\n")[:-1], self._spelled(lines).split("\n")
                )
            ]
        )

    def _encode_distinct(
        self, words: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and the start and length of each word's. In sorted order, neighbours look up the same merges."""
        order = pc.sort_indices(words).to_numpy()
        steps = np.array_split(order, order.size // _WORDS_PER_STEP + 1)
        ids, lengths = map(
            np.concatenate,
            zip(*(self._encode_words(words.take(step)) for step in steps)),
        )
        place = np.empty(order.size, np.int64)
        place[order] = np.arange(order.size)
        return ids, lengths_to_offsets(lengths)[place], lengths[place]

    def encode(
        self, portions: Iterable[list[bytes]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each portion of texts, the ids of all of them and the bounds of each one's."""
        words, text_bounds = zip(
            *(_pre_tokenize(texts, self._ends_word) for texts in portions)
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids, starts, lengths = self._encode_distinct(words.dictionary)
        portion_ends = np.cumsum([bounds[-1] for bounds in text_bounds])
        for codes, bounds in zip(
            np.split(words.indices.to_numpy(), portion_ends), text_bounds
        ):
            yield ids.take(
                concat_ranges(starts[codes], lengths[codes])
            ), lengths_to_offsets(lengths[codes])[bounds]

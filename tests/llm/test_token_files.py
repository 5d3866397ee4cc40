"""Tests that token files round-trip exactly the token IDs produced by tokenizing each full text."""

import os
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heliovane.llm.recipe import resolve_tokenizer_path
from heliovane.llm.stream_vbyte import decode, encode
from heliovane.llm.token_files import read_token_files, write_token_files
from heliovane.llm.tokenizing import WordEncoder, is_word_level
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows_equal

CHARACTERS = "aJs7 \n\t\v.,'!-<|>=_éİΣſ\u0301\u030c\u0338\u00a0\u0958\u2003\x00\x1f日🙂"
TEXT_FRAGMENTS = [*CHARACTERS, "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    control, data = encode(np.array(values, np.uint32))
    assert len(data) == sum(max(-(-value.bit_length() // 8), 1) for value in values)
    assert decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = encode(np.array([1, 0x0201, 0x030201, 0x04030201, 5], np.uint32))
    assert (control, data) == (
        bytes([0b11100100, 0]),
        bytes([1, 1, 2, 1, 2, 3, 1, 2, 3, 4, 5]),
    )
    with pytest.raises(ValueError):
        decode(control, data[:-1], 5)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(resolve_tokenizer_path()).read_text("utf-8")
    assert is_word_level(tokenizer_json)
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(database=None, deadline=None, max_examples=1_000)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(categories=["L"], max_codepoint=0x600))
        | st.text(),
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoders, texts):
    word_encoder, tokenizer = encoders
    encoded_batches = word_encoder.encode(
        [text.encode() for text in batch] for batch in (texts[:1], texts[1:])
    )
    actual = [
        ids[start:end].tolist()
        for ids, offsets in encoded_batches
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_encoder_matches_tokenizer_for_low_code_points_in_words_and_before_punctuation(
    encoders,
):
    word_encoder, tokenizer = encoders
    texts = [
        f"{char}. a{char}b {char}{char}!? é{char}=\u0338".encode()
        for char in map(chr, range(0x1000))
    ]
    # These bytes are invalid UTF-8 on purpose.
    texts += [b"caf\xc3 au\xa9. lait\xe2\x80", b"\xe2\xc3\xa9, \xc3a."]
    ids, offsets = next(word_encoder.encode([texts]))
    expected = tokenizer.encode_batch(
        [text.decode(errors="replace") for text in texts], add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_corpus_round_trip_preserves_order_and_ids(spark, tmp_path, name, end_id):
    rng = random.Random(1)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    output_dir = tmp_path / "corpus"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 8_000),
        *(generate_text(rng, 3, "fr") for _ in range(40)),
    ]
    rows = (
        [(7 * index - 20, text) for index, text in enumerate(texts)]
        + [(999, "twice")] * 2
        + [(None, "last")]
    )
    write_token_files(
        make_documents_df(spark, rng.sample(rows, len(rows))),
        str(output_dir),
        tokenizer_path,
        end_id,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    token_counts = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append(
            (doc_id, token_counts.total(), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_counts.update(ids)
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)
    ranking = np.fromfile(output_dir / "ranking.u32", "<u4")[: len(token_counts)]
    assert ranking.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert (
        sum(part_file.stat().st_size for part_file in output_dir.glob("*.tokens"))
        < 1.5 * token_counts.total()
    )


def test_rejects_overwrite_and_detects_corrupt_files(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "some text")])
    output_dir = tmp_path / "corpus"
    write_token_files(docs_df, str(output_dir), resolve_tokenizer_path(), 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), resolve_tokenizer_path(), 2)
    part_file = max(output_dir.glob("*.tokens"), key=lambda file: file.stat().st_size)
    # Corrupt the file on purpose: first truncate it, then empty it.
    for content in (part_file.read_bytes()[:-1], b""):
        part_file.write_bytes(content)
        with pytest.raises(Exception, match="damaged token file"):
            read_token_files(spark, str(output_dir)).collect()

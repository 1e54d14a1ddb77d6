"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    make_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)
from tonesieve.llm import bpe
from tonesieve.llm.inputs import vocabulary_path
from tonesieve.llm.merge_tree import Merges, merge_words

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
parametrize_vocabularies = pytest.mark.parametrize("name", [WORDS, BYTES])

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "'",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\u00a0",
]
EDGE_CASE_FRAGMENTS += [
    "İ",
    "Σ",
    "ß",
    "e\u0301",
    "\u0338",
    "½",
    "12",
    "aaa",
    "漢",
    "😀",
    "\u1100\u1161",
    "</w>",
    "\0",
]


def path(name: str) -> str:
    return str(Path(vocabulary_path()).with_name(name))


@cache
def both(name: str) -> tuple[bpe.Vocabulary, Tokenizer]:
    return bpe.Vocabulary(
        Path(path(name)).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path(name))


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    vocabulary, reference = both(name)
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids, lengths = vocabulary.encode(pa.array(texts, pa.string()))
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]
    ] == expected_ids
    assert vocabulary.decode(ids, lengths).to_pylist() == reference.decode_batch(
        expected_ids, skip_special_tokens=False
    )


@parametrize_vocabularies
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_matches_reference_on_edge_case_texts(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_vocabularies
def test_matches_reference_on_unicode_range_and_long_texts(name):
    unicode_texts = [
        f"a{chr(code_point)}'S{chr(code_point)} {chr(code_point)}1"
        for code_point in range(0x2500)
    ]
    assert_matches_reference_tokenizer(
        name,
        unicode_texts + [generate_text(0, 3000, language) for language in SYLLABLES],
    )


@pytest.mark.parametrize("n_words", [1, 40], ids=["singly", "in lockstep"])
def test_merges_leftmost_lowest_rank_pair_first(n_words):
    merges = Merges([(1, 1, 5), (0, 1, 6), (5, 1, 7), (0, 0, 8)])
    ids, lengths = merge_words(
        np.tile([0, 0, 0, 1, 1, 1], n_words), np.full(n_words, 6), merges
    )
    assert ids.tolist() == [8, 0, 7] * n_words and lengths.tolist() == [3] * n_words


def test_encodes_edge_case_rows_and_very_long_words(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a" * 100_001,
        generate_text(1, 20_000).replace(" ", ""),
        generate_text(2, 100_000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "n_tokens"
    )
    result_df = bpe.encode(docs, path(WORDS), and_decode=True)
    reference = both(WORDS)[1]
    for text, (n_tokens, packed_ids, decoded) in zip(
        texts, collect_in_input_order(result_df, "n_tokens", "token_ids", "decoded")
    ):
        expected_ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (
            n_tokens == len(expected_ids)
            and np.frombuffer(packed_ids, "<u4").tolist() == expected_ids
        )
        assert decoded == reference.decode(expected_ids, skip_special_tokens=False)
    assert_columns_preserved(result_df)


def test_whitespace_preserving_vocabulary_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS)]
    encoded_df = bpe.encode(make_documents_df(spark, enumerate(texts)), path(BYTES))
    assert collect_in_input_order(bpe.decode(encoded_df, path(BYTES)), "decoded") == [
        (text or "",) for text in texts
    ]


def test_decoding_skips_unknown_ids_and_nulls(spark):
    packed_ids = np.array([49406, 10**9, 49407], "<u4").tobytes()
    encoded_df = make_documents_df(
        spark, [(1, None, packed_ids), (2, None, None)], "token_ids binary"
    )
    assert collect_in_input_order(bpe.decode(encoded_df, path(WORDS)), "decoded") == [
        ("<|startoftext|> <|endoftext|>",),
        ("",),
    ]


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark, tmp_path):
    assert bpe.encode(make_documents_df(spark, []), path(WORDS)).collect() == []
    config = json.loads(Path(path(WORDS)).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.encode(make_documents_df(spark, []), str(tmp_path / "other.json"))

"""Byte-level BPE encoding and decoding of full texts, using a ``tokenizers`` vocabulary file.

``merge_tree`` applies the merges once per distinct word in a batch. ``tokenizers`` is only used for normalisation
and pre-tokenisation, because its Unicode tables define the word boundaries for its vocabularies.
"""

import json
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tonesieve.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from tonesieve.llm.merge_tree import Merges, merge_words
from tonesieve.llm.runtime import make_kernel_udf, with_struct_fields
from tonesieve.llm.words import TokenisedTexts, split_words

MAX_VOCABULARY_BYTES = 64 << 20

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_OF_CHAR = {byte: byte for byte in _PRINTABLE_BYTES} | {
    256 + i: byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Normaliser and pre-tokeniser config of vocabularies that lowercase text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin text without combining marks is already normalised, and all Unicode versions classify it identically.
_PLAIN_LATIN = r"^[\x21-\x7E\x{A1}-\x{24F}]*$"
# This byte never occurs in valid UTF-8, so it can distinguish special tokens from ordinary pre-tokens.
_SPECIAL_TOKEN_MARKER = b"\xff"


class Vocabulary:
    """A parsed vocabulary file that encodes texts to token ids and decodes them back."""

    def __init__(self, content: str):
        config = json.loads(content)
        _validate_config(config)
        model = config["model"]
        token_to_id = config["model"]["vocab"]
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = Merges(
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merge_pairs
        )
        chars = [chr(code) for code in sorted(_BYTE_OF_CHAR, key=_BYTE_OF_CHAR.get)]
        self.byte_ids = np.array([token_to_id[char] for char in chars])
        self.final_byte_ids = np.array(
            [token_to_id[char + (model["end_of_word_suffix"] or "")] for char in chars]
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.special_ids = np.array(list(special_tokens.values()), np.int64)
        self.special_pieces = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.binary(),
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        tokeniser = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.normaliser = tokeniser.normalizer
        self.splitter = tokeniser.pre_tokenizer
        self.word_by_word = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALISERS and (
            config["pre_tokenizer"].get("pretokenizers") == _WORD_SPLITTERS
        )

        self.restores_bytes = config["decoder"] is not None
        token_to_bytes = _to_bytes if self.restores_bytes else str.encode
        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in token_to_id.items()
        } | {token_id: special.encode() for special, token_id in special_tokens.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.word_by_word:
            segments = split_words(texts)
            plain_latin_mask = pc.match_substring_regex(
                segments.distinct, _PLAIN_LATIN
            ).to_numpy(zero_copy_only=False)
        else:
            segments = TokenisedTexts(
                texts.fill_null(""),
                np.arange(len(texts)),
                np.ones(len(texts), np.int64),
            )
            plain_latin_mask = np.zeros(len(texts), bool)
        split_plain = regex.compile(_WORD_PATTERN).findall
        has_special = self.special_pattern.search
        pretoken_lists = [
            (
                split_plain(segment.lower())
                if is_plain and not has_special(segment)
                else self._split(segment)
            )
            for segment, is_plain in zip(
                segments.distinct.to_numpy(zero_copy_only=False),
                plain_latin_mask.tolist(),
            )
        ]
        pretoken_array = pa.array(pretoken_lists, pa.list_(pa.binary()))
        dict_encoded = pretoken_array.flatten().dictionary_encode()
        pretokens = TokenisedTexts(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            pretoken_array.value_lengths().to_numpy(),
        )
        token_ids, lengths = merge_words(
            *self._initial_symbols(pretokens.distinct), self.merges
        )
        return segments.expand(*pretokens.expand(token_ids.astype("<u4"), lengths))

    def decode(self, token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode flat ids, using ``lengths[i]`` for text i. If the file has no decoder, join tokens with spaces."""
        tokens = self.spellings.take(np.minimum(token_ids, len(self.spellings) - 1))
        if tokens.null_count:
            valid_offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            lengths = np.diff(valid_offsets[lengths_to_offsets(lengths)])
        joined = pc.binary_join(
            to_list_array(tokens, lengths), b"" if self.restores_bytes else b" "
        )
        if self.restores_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _split(self, text: str) -> list[bytes]:
        """Split text into special tokens and pre-tokens. Merges never cross pre-token boundaries."""
        pretokens = []
        for index, part in enumerate(self.special_pattern.split(text)):
            if index % 2:
                pretokens.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalised = (
                    self.normaliser.normalize_str(part)
                    if self.normaliser is not None
                    else part
                )
                pretokens += [
                    _to_bytes(pretoken)
                    for pretoken, _ in self.splitter.pre_tokenize_str(normalised)
                ]
        return pretokens

    def _initial_symbols(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged ids and their count per pre-token: one id per byte, or one for a special token."""
        special_indices = (
            pc.index_in(pretokens, self.special_pieces).fill_null(-1).to_numpy()
        )
        data, lengths = unpack_binary(
            pc.if_else(special_indices >= 0, _SPECIAL_TOKEN_MARKER, pretokens)
        )
        symbols = self.byte_ids[data]
        ends = lengths_to_offsets(lengths)[1:] - 1
        symbols[ends] = self.final_byte_ids[data[ends]]
        symbols[ends[special_indices >= 0]] = self.special_ids[
            special_indices[special_indices >= 0]
        ]
        return symbols, lengths


def encode(
    docs_df: DataFrame, vocabulary_file: str, and_decode: bool = False
) -> DataFrame:
    """Tokenise the full ``text`` of each row and add ``n_tokens`` and ``token_ids``, without a shuffle.

    Ids are packed as little-endian uint32, the layout that training jobs memory-map. Special tokens in the text
    are encoded, but none are inserted, and there is no truncation or padding. Null text is treated as empty.
    ``and_decode`` also adds the output of ``decode`` in the same pass. Rows are encoded independently, so
    duplicates get identical results. Other columns pass through; those named like an output column are replaced.
    """
    get_vocabulary = _broadcast_vocabulary(docs_df, vocabulary_file)

    def encode_batch(batch: pa.RecordBatch) -> list:
        token_ids, lengths = get_vocabulary().encode(batch["text"])
        return [
            lengths,
            pack_binary(token_ids, lengths),
            *([get_vocabulary().decode(token_ids, lengths)] if and_decode else []),
        ]

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if and_decode else ""
    )
    return with_struct_fields(
        docs_df,
        make_kernel_udf(docs_df.sparkSession, encode_batch, schema)(
            text=make_valid_utf8("text")
        ),
    )


def decode(df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Decode the packed ``token_ids`` to text, adding or replacing the ``decoded`` column.

    Special tokens are kept in the output, unknown ids are skipped, and null decodes to an empty string.
    """
    get_vocabulary = _broadcast_vocabulary(df, vocabulary_file)

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [get_vocabulary().decode(*unpack_binary(batch["ids"], "<u4"))]

    return with_struct_fields(
        df,
        make_kernel_udf(df.sparkSession, decode_batch, "decoded string")(
            ids=col("token_ids")
        ),
    )


def _broadcast_vocabulary(
    df: DataFrame, vocabulary_file: str
) -> Callable[[], Vocabulary]:
    """Broadcast a local vocabulary file and return a function that loads it on the executors."""
    if Path(vocabulary_file).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"A vocabulary file may have at most {MAX_VOCABULARY_BYTES:,} bytes."
        )
    content = Path(vocabulary_file).read_text(encoding="utf-8")
    _validate_config(json.loads(content))
    broadcast_content = df.sparkSession.sparkContext.broadcast(content)
    return lambda: _parse_vocabulary_cached(broadcast_content.value)


@lru_cache(maxsize=1)
def _parse_vocabulary_cached(content: str) -> Vocabulary:
    return Vocabulary(content)


def _to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_OF_CHAR).encode("latin-1")


def _validate_config(config: dict) -> None:
    model = config["model"]
    pre_tokeniser = config["pre_tokenizer"] or {}
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and pre_tokeniser.get("pretokenizers", [pre_tokeniser])[-1].get("type")
        == "ByteLevel"
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")

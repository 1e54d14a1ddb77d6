"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton over a sample of its labelled text. A document is parsed into the
longest phrases that occur in that sample, and the language that encodes it in the fewest bits per byte is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    when,
)

from tonesieve.llm.arrays import lengths_to_parent_indices
from tonesieve.llm.runtime import make_kernel_udf, map_groups, with_struct_fields
from tonesieve.llm.sampling import sample_distinct
from tonesieve.llm.suffix_automaton import SuffixAutomaton

UNDETERMINED = "und"
# Labelled text is sampled in single-line passages of at most this many characters, so the sample spans many
# documents and a line they share, often in another language, is no more likely to be sampled than any other.
PASSAGE_CHARS = 256
# Texts are split into segments of this length for vectorised parsing. Phrases never cross a segment boundary.
SEGMENT_BYTES = 256
# Large slices amortise the cost of building the transition table once per slice and language.
SLICE_BYTES = 10 << 20

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Language:
    """A language's name and the suffix automaton built from ``n_bytes`` of its text.

    ``phrases_per_byte`` is the held-out phrase rate, measured by parsing one half of the sample against the other.
    """

    name: str
    n_bytes: int
    automaton: SuffixAutomaton
    phrases_per_byte: float

    @property
    def bits_per_phrase(self) -> float:
        """Bits needed to encode a phrase's offset and length. Makes samples of different sizes comparable."""
        return float(np.log2(self.n_bytes * SEGMENT_BYTES))

    @property
    def max_bits_per_byte(self) -> float:
        """Acceptance threshold: midway between the held-out cost and the worst case of one phrase per byte."""
        return self.bits_per_phrase * (self.phrases_per_byte + 1) / 2


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter. False for null."""
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def train_language_models(
    labelled_docs: DataFrame, sample_chars: int = 1 << 16, seed: int = 0
) -> list[Language]:
    """Build an automaton per ``lang`` from at most ``sample_chars`` characters of its ``text``.

    Rows with no language or no letters are ignored, and duplicates count once. Input with more than 256
    languages is rejected, so ``sample_chars`` bounds the size of the later broadcast.
    """
    passage = explode(
        regexp_extract_all(make_valid_utf8("text"), lit(f".{{1,{PASSAGE_CHARS}}}"), 0)
    )
    passages = labelled_docs.select(col("lang").cast("string"), passage.alias("text"))
    valid_passages = passages.filter(
        has_letter(col("text")) & (col("lang") != UNDETERMINED)
    )
    sample = sample_distinct(
        valid_passages,
        col("lang"),
        col("text"),
        max(sample_chars // PASSAGE_CHARS, 1),
        seed,
    )
    schema = "name string, n_bytes long, edges binary, phrases_per_byte double"
    models = map_groups([sample], ["stratum"], _build_automaton, schema)
    return [
        Language(
            name,
            n_bytes,
            SuffixAutomaton(*np.frombuffer(edges, np.int32).reshape(3, -1)),
            phrases_per_byte,
        )
        for name, n_bytes, edges, phrases_per_byte in sorted(models.collect())
    ]


def identify_languages(docs: DataFrame, languages: list[Language]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed over the full ``text``, without a shuffle.

    ``score`` is the predicted language's probability, using the likelihoods implied by the code lengths.
    Ties are broken by ascending name. Texts that are null or have no letters get ``und`` with score 0,
    as do all texts if ``languages`` is empty. Rows are scored independently, so duplicates get the same result.
    Existing columns with these three names are overwritten; other columns pass through.
    """
    broadcast_languages = docs.sparkSession.sparkContext.broadcast(
        sorted(languages, key=lambda language: language.name)
    )
    schema = "lang_pred string, score double, bits_per_byte double"
    identify_udf = make_kernel_udf(
        docs.sparkSession,
        lambda batch: _identify_batch(batch, broadcast_languages.value),
        schema,
        SLICE_BYTES,
    )
    return with_struct_fields(
        docs, identify_udf(text=when(has_letter(col("text")), make_valid_utf8("text")))
    )


def fits_language(languages: list[Language]) -> Column:
    """Return whether a text is below its predicted language's cost threshold. ``score`` is only a relative measure."""
    thresholds = [
        when(col("lang_pred") == language.name, language.max_bits_per_byte)
        for language in languages
    ]
    return coalesce(col("bits_per_byte") < coalesce(*thresholds, lit(0.0)), lit(False))


def _normalise(text: str | None) -> bytes:
    """Lower-case the text, treat ASCII digits and punctuation as separators, and end each word with one space."""
    return (
        b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split()) + b" "
        if text
        else b""
    )


def _build_automaton(sample: pa.Table) -> list:
    text = b" " + b"".join(map(_normalise, sample.sort_by("rank")["item"].to_pylist()))
    train_text = text[: len(text) // 2]
    holdout_text = text[len(text) // 2 :]
    padding = -len(holdout_text) % SEGMENT_BYTES
    n_phrases = (
        SuffixAutomaton.of(train_text)
        .count_phrases(_to_segment_matrix(holdout_text + bytes(padding)))
        .sum()
        - padding
    )
    return [
        sample["stratum"][:1],
        [len(text)],
        [np.stack(SuffixAutomaton.of(text)).tobytes()],
        [n_phrases / len(holdout_text)],
    ]


def _to_segment_matrix(padded: bytes) -> np.ndarray:
    return np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()


def _identify_batch(batch: pa.RecordBatch, languages: list[Language]) -> list:
    if not languages:
        return [[UNDETERMINED] * len(batch), np.zeros(len(batch)), [None] * len(batch)]
    texts = [_normalise(text) for text in batch["text"].to_pylist()]
    lengths = np.array([len(text) for text in texts])
    padding = -lengths % SEGMENT_BYTES
    padded = b"".join(
        text + bytes(pad_length) for text, pad_length in zip(texts, padding.tolist())
    )
    segments = _to_segment_matrix(padded)
    text_indices = lengths_to_parent_indices((lengths + padding) // SEGMENT_BYTES)

    bits = np.empty((len(languages), len(texts)))
    for row, language in zip(bits, languages):
        # Samples never contain a zero byte, so each padding byte adds exactly one phrase.
        n_phrases = (
            np.bincount(
                text_indices, language.automaton.count_phrases(segments), len(texts)
            )
            - padding
        )
        row[:] = n_phrases * language.bits_per_phrase

    min_bits = bits.min(axis=0)
    is_empty = lengths == 0
    predictions = np.array([language.name for language in languages], object)[
        bits.argmin(axis=0)
    ]
    return [
        np.where(is_empty, UNDETERMINED, predictions),
        np.where(is_empty, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        pa.array(min_bits / np.maximum(lengths, 1), mask=is_empty),
    ]

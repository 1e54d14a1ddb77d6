"""Toxicity scoring by the log-likelihood ratio of toxic and non-toxic Kneser-Ney language models."""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    try_divide,
)

from tonesieve.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from tonesieve.llm.key_sieve import KeySieve
from tonesieve.llm.kneser_ney import (
    TOKEN_BITS,
    KneserNeyPair,
    count_overflow_entries,
    estimate_models,
    lag_within_texts,
)
from tonesieve.llm.runtime import (
    make_kernel_udf,
    content_key,
    map_texts,
    temp_column_name,
    with_struct_fields,
    with_lookup_fields,
)
from tonesieve.llm.words import TokenisedTexts, hash_strings, split_words
from tonesieve.sources.tables import materialise

# Words are split into a stem of this length and a suffix, so that unseen inflections of an insult still match.
STEM_LETTERS = 5


def train_toxicity_models(
    labelled: DataFrame,
    discount: float = 0.75,
    min_ratio: float = 4.0,
    min_evidence: float = 15.0,
) -> KneserNeyPair:
    """Train one bigram model per ``toxic`` label (1 or 0) on the full ``text`` of each row.

    Rows with no label or no words are ignored, and duplicate rows count each time. Unless both classes have
    examples, the models are identical and no text is classified as toxic. See ``estimate_models`` for parameters.
    """
    examples = labelled.dropna(subset="toxic").select(
        make_valid_utf8("text").alias("text"), (col("toxic") == 1).alias("toxic")
    )

    def scan_examples(kernel: Callable, schema: str) -> DataFrame:
        def apply_kernel(batch: pa.RecordBatch) -> list:
            words, tokens, tokens_per_word = _tokenise(batch["text"])
            return kernel(
                *words.expand(tokens, tokens_per_word),
                batch["toxic"].to_numpy(zero_copy_only=False),
            )

        return map_texts(examples, apply_kernel, schema)

    return estimate_models(scan_examples, discount, min_ratio, min_evidence)


def score_toxicity(
    docs: DataFrame, models: KneserNeyPair, min_gap: float = 0.005
) -> DataFrame:
    """Add each model's mean per-token log-likelihood over the full ``text``, plus ``score`` and ``predicted``.

    The score increases from 0 to 1 with ``toxic_log_likelihood`` minus ``ordinary_log_likelihood``. It reaches
    0.5 at a difference of ``min_gap``, at or above which ``predicted`` is 1. Text that is null or has no letters
    or digits gets null likelihoods and a score of 0. Rows are scored independently, so duplicates get the same
    result. Other columns are preserved unless their names collide with the output columns. A shuffle is only
    needed for models with an overflow table.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        replace(models, overflow=None)
    )

    def sum_log_probs(batch: pa.RecordBatch) -> list:
        model_pair = broadcast_models.value
        words, tokens, tokens_per_word = _tokenise(batch["text"])
        rows, lengths = words.expand(model_pair.rows_of(tokens), tokens_per_word)
        log_probs = model_pair.log_probabilities(
            lag_within_texts(
                rows, lengths, model_pair.rows_of(np.zeros(1, np.int64))[0]
            ),
            rows,
        )
        text_indices = lengths_to_parent_indices(lengths)
        return [
            lengths,
            *(
                np.bincount(text_indices, class_log_probs, len(batch))
                for class_log_probs in log_probs.T
            ),
        ]

    def build_result(adjustments: Column) -> Column:
        ordinary, toxic = (
            try_divide(
                sums[f"log{label}"] + coalesce(adjustments[f"gain{label}"], lit(0.0)),
                sums["n_tokens"],
            )
            for label in (0, 1)
        )
        score = coalesce(
            0.5 + atan2(toxic - ordinary - min_gap, lit(min_gap)) / np.pi, lit(0.0)
        )
        return struct(
            toxic.alias("toxic_log_likelihood"),
            ordinary.alias("ordinary_log_likelihood"),
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
        )

    text = make_valid_utf8("text")
    temp_name = temp_column_name()
    log_probs_udf = make_kernel_udf(
        docs.sparkSession, sum_log_probs, "n_tokens long, log0 double, log1 double"
    )
    with_sums = docs.withColumn(temp_name, log_probs_udf(text=text))
    sums = col(temp_name)
    if models.overflow is None:
        return with_struct_fields(
            with_sums,
            build_result(struct(lit(0.0).alias("gain0"), lit(0.0).alias("gain1"))),
        ).drop(temp_name)
    adjustments = _compute_overflow_adjustments(
        docs.select(content_key(text).alias("key"), text.alias("text")), models.overflow
    )
    return with_lookup_fields(
        with_sums, content_key(text), adjustments, build_result, "copies"
    ).drop(temp_name)


def _compute_overflow_adjustments(texts: DataFrame, overflow: DataFrame) -> DataFrame:
    """Materialise the overflow's contribution to both log-likelihoods of each distinct ``text``, by ``key``."""
    key_filter = texts.sparkSession.sparkContext.broadcast(
        KeySieve.of(overflow, "entry")
    )

    def extract_probes(batch: pa.RecordBatch) -> list:
        words, tokens, tokens_per_word = _tokenise(batch["text"])
        rows, entries, counts = count_overflow_entries(
            *words.expand(tokens, tokens_per_word), key_filter.value
        )
        return [batch["high"].take(rows), batch["low"].take(rows), entries, counts]

    probes = map_texts(
        texts.select("key.*", "text"),
        extract_probes,
        "high long, low long, entry long, n long",
    )
    matches = probes.groupBy(probes.columns).count().join(overflow, "entry")
    adjustments = matches.groupBy("high", "low").agg(
        F.max("count").alias("copies"),
        *(F.sum(col("n") * col(name)).alias(name) for name in ("gain0", "gain1")),
    )
    return materialise(
        adjustments.withColumn("key", struct("high", "low")).drop("high", "low"),
        "toxicity-gains",
    )


def _tokenise(texts: pa.Array) -> tuple[TokenisedTexts, np.ndarray, np.ndarray]:
    """Return the texts split into words, the flattened tokens of the distinct words, and each word's token count."""
    words = split_words(texts)
    split = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    terms = split.flatten()
    parts = pc.utf8_slice_codeunits(terms, 0, STEM_LETTERS), pc.utf8_slice_codeunits(
        terms, STEM_LETTERS
    )
    encoded = [part.dictionary_encode() for part in parts]
    stems, suffixes = (
        hash_strings(part.dictionary)[part.indices.to_numpy()] for part in encoded
    )
    hashes = np.column_stack([stems, ~suffixes]) >> 64 - TOKEN_BITS
    non_empty = np.column_stack(
        [pc.binary_length(part).to_numpy() > 0 for part in parts]
    )
    tokens_per_word = np.diff(
        lengths_to_offsets(non_empty.ravel())[2 * split.offsets.to_numpy()]
    )
    return words, hashes[non_empty].view(np.int64), tokens_per_word

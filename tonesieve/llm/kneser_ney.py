"""A pair of interpolated Kneser-Ney bigram models, one per class, over shared backoff counts.

    P(w | v, class) = discounted bigram count in the class + backoff(v) * P(w | class)
    P(w | class)    = discounted continuation count in the class + backoff * P(w)
    P(w)            = discounted continuation count in both classes together

Only n-grams that differ significantly between the classes keep class-specific counts. All others, especially rare
ones, back off to the shared counts in both models, so they add no noise to the comparison.

Model size is unbounded. The most frequent entries are broadcast, and the rest are stored in an overflow table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    shiftright,
    struct,
    when,
)

from tonesieve.llm.arrays import (
    mark_run_starts,
    find,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from tonesieve.llm.key_sieve import KeySieve
from tonesieve.llm.runtime import Store, workspace
from tonesieve.llm.sampling import collect_most_frequent
from tonesieve.sources.tables import materialise

# Bit width of a token id. Id 0 marks the start of a text.
TOKEN_BITS = 31
BIGRAM_COUNTS = "bigram long, positive boolean, n long"
LEFT_CONTEXTS = "bigram long, positive boolean, before int"
# Together these cap the broadcast part of the models at about 30 MB. They do not affect scores.
MAX_TOKENS = 400_000
MAX_BIGRAMS = 500_000

# Applies a kernel with the signature of ``count_bigrams`` to all labelled texts, returning rows of the given schema.
Scan = Callable[[Callable, str], DataFrame]

_CLASSES = (0, 1)
# A token's overflow keys, as predicted token and as context, are offset so they cannot collide with bigram keys.
_PREDICTED_KEY_OFFSET = 1 << 2 * TOKEN_BITS
_CONTEXT_KEY_OFFSET = _PREDICTED_KEY_OFFSET + (1 << TOKEN_BITS)


@dataclass(frozen=True)
class KneserNeyPair:
    """Both models in backoff form, one column per class. The last row of the token arrays is for unknown tokens.

    ``overflow`` is the materialised table of entries that did not fit in the arrays, if any. Each occurrence of an
    ``entry`` adds ``gain0`` and ``gain1`` to the log-probabilities computed from the arrays.
    """

    tokens: np.ndarray
    log_unigram: np.ndarray
    log_backoff: np.ndarray
    bigrams: np.ndarray
    log_bigram: np.ndarray
    overflow: DataFrame | None = None

    def rows_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the row index of each token."""
        return find(self.tokens, tokens) % len(self.log_unigram)

    def log_probabilities(
        self, context_rows: np.ndarray, token_rows: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token given its context, under both models."""
        log_probs = self.log_backoff.take(context_rows, axis=0) + self.log_unigram.take(
            token_rows, axis=0
        )
        starts_bigram, ends_bigram = np.zeros((2, len(self.log_unigram)), bool)
        starts_bigram[self.bigrams >> TOKEN_BITS] = ends_bigram[
            self.bigrams % (1 << TOKEN_BITS)
        ] = True
        candidates = np.flatnonzero(
            starts_bigram[context_rows] & ends_bigram[token_rows]
        )
        bigram_rows = find(
            self.bigrams,
            context_rows[candidates] << TOKEN_BITS | token_rows[candidates],
        )
        log_probs[candidates[bigram_rows >= 0]] = self.log_bigram[
            bigram_rows[bigram_rows >= 0]
        ]
        return log_probs


def lag_within_texts(
    values: np.ndarray, lengths: np.ndarray, fill_value: int = 0
) -> np.ndarray:
    """Lag values by one within each concatenated text, using ``fill_value`` at the start of a text."""
    lagged = np.roll(values, 1)
    lagged[lengths_to_offsets(lengths)[:-1][lengths > 0]] = fill_value
    return lagged


def count_bigrams(
    tokens: np.ndarray, lengths: np.ndarray, positive: np.ndarray
) -> list[np.ndarray]:
    """Count bigrams by class in concatenated, labelled texts and return the ``BIGRAM_COUNTS`` columns."""
    keys = np.sort(_encode_bigrams(tokens, lengths) << 1 | np.repeat(positive, lengths))
    starts, counts = find_runs(keys)
    return [keys[starts] >> 1, keys[starts] & 1 == 1, counts]


def count_overflow_entries(
    tokens: np.ndarray, lengths: np.ndarray, key_filter: KeySieve
) -> list[np.ndarray]:
    """Count candidate overflow entries per text and return the text index, entry and count columns."""
    entries = np.stack(
        [
            _encode_bigrams(tokens, lengths),
            tokens + _PREDICTED_KEY_OFFSET,
            lag_within_texts(tokens, lengths) + _CONTEXT_KEY_OFFSET,
        ]
    )
    is_candidate = key_filter.passes(entries)
    text_indices = np.broadcast_to(lengths_to_parent_indices(lengths), entries.shape)[
        is_candidate
    ]
    entries = entries[is_candidate]
    order = np.lexsort((entries, text_indices))
    starts, counts = find_runs(text_indices[order], entries[order])
    return [text_indices[order[starts]], entries[order[starts]], counts]


def estimate_models(
    scan: Scan, discount: float, min_ratio: float, min_evidence: float
) -> KneserNeyPair:
    """Estimate both models from counts aggregated in two distributed scans.

    An n-gram differs significantly if it is at least ``min_ratio`` times as frequent in one class, with a G
    statistic of at least ``min_evidence``. The same must hold for its number of distinct left contexts, which
    duplicate texts cannot inflate.
    """
    partial_counts = scan(count_bigrams, BIGRAM_COUNTS)
    bigram_counts = partial_counts.groupBy("bigram").agg(*_sums_by_class(col("n"), "n"))
    with workspace(partial_counts.sparkSession, "kneser-ney") as store:
        bigrams = store(bigram_counts)
        tokens = store(_token_counts(bigrams))
        totals = tokens.agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n0", "n1", "left0", "left1", "left")
            ),
            *(
                count_if(col(f"n{label}") > 0).alias(f"types{label}")
                for label in _CLASSES
            ),
        ).first()
        is_significant = partial(
            _differs_significantly,
            totals=totals,
            min_ratio=min_ratio,
            min_evidence=min_evidence,
        )
        tokens = tokens.withColumn(
            "differs", is_significant("n", "n") & is_significant("left", "left")
        )
        significant_bigrams = store(
            _with_left_counts(bigrams.filter(is_significant("n", "n")), scan).filter(
                is_significant("left", "n")
            )
        )
        vocabulary = store(_select_vocabulary(tokens, significant_bigrams))
        return _split_overflow(
            *_smooth(vocabulary, significant_bigrams, totals, discount, store)
        )


def _encode_bigrams(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return lag_within_texts(tokens, lengths) << TOKEN_BITS | tokens


def _decode_bigram() -> tuple[Column, Column]:
    return shiftright("bigram", TOKEN_BITS), col("bigram") % (1 << TOKEN_BITS)


def _per_class(name: str, make_expr: Callable[[int], Column]) -> list[Column]:
    return [make_expr(label).alias(f"{name}{label}") for label in _CLASSES]


def _sums_by_class(count: Column, name: str) -> list[Column]:
    return _per_class(
        name,
        lambda label: F.sum(when(col("positive") == bool(label), count).otherwise(0)),
    )


def _with_left_counts(bigrams: DataFrame, scan: Scan) -> DataFrame:
    """Add ``left0`` and ``left1``: the exact number of distinct tokens preceding each bigram in each class."""
    broadcast_filter = bigrams.sparkSession.sparkContext.broadcast(
        KeySieve.of(bigrams, "bigram")
    )

    def extract_left_contexts(
        tokens: np.ndarray, lengths: np.ndarray, positive: np.ndarray
    ) -> list[np.ndarray]:
        bigram_keys = _encode_bigrams(tokens, lengths)
        is_candidate = broadcast_filter.value.passes(bigram_keys)
        keys = (bigram_keys << 1 | np.repeat(positive, lengths))[is_candidate]
        contexts = lag_within_texts(bigram_keys >> TOKEN_BITS, lengths)[
            is_candidate
        ].astype(np.int32)
        order = np.lexsort((contexts, keys))
        distinct_indices = order[mark_run_starts(keys[order], contexts[order])]
        return [
            keys[distinct_indices] >> 1,
            keys[distinct_indices] & 1 == 1,
            contexts[distinct_indices],
        ]

    counts = (
        scan(extract_left_contexts, LEFT_CONTEXTS)
        .distinct()
        .groupBy("bigram")
        .agg(*_sums_by_class(lit(1), "left"))
    )
    return bigrams.join(counts, "bigram")


def _token_counts(bigrams: DataFrame) -> DataFrame:
    """Count occurrences, distinct predecessors, occurrences as context and distinct successors per token and class."""
    seen = [(col(f"n{label}") > 0).cast("long") for label in _CLASSES]
    predicted_counts = {
        "n0": col("n0"),
        "n1": col("n1"),
        "left0": seen[0],
        "left1": seen[1],
        "left": lit(1),
    }
    context_counts = {
        "followed0": col("n0"),
        "followed1": col("n1"),
        "right0": seen[0],
        "right1": seen[1],
    }
    return (
        bigrams.select(
            "n0", "n1", posexplode(array(*_decode_bigram())).alias("end", "token")
        )
        .groupBy("token")
        .agg(
            *(
                F.sum(when(col("end") == position, count).otherwise(0)).alias(name)
                for position, counts in enumerate((context_counts, predicted_counts))
                for name, count in counts.items()
            )
        )
    )


def _differs_significantly(
    count: str, total: str, totals: Row, min_ratio: float, min_evidence: float
) -> Column:
    """Return whether the per-class rates differ enough to meet both the ratio and G-test thresholds."""
    counts = [col(f"{count}{label}") for label in _CLASSES]
    class_totals = [totals[f"{total}{label}"] for label in _CLASSES]
    if not all(class_totals):
        return lit(False)
    rates = [n / class_total for n, class_total in zip(counts, class_totals)]
    pooled_rate = (counts[0] + counts[1]) / sum(class_totals)
    g_terms = [
        when(n > 0, 2 * n * log(rate / pooled_rate)).otherwise(0)
        for n, rate in zip(counts, rates)
    ]
    return (greatest(*rates) >= min_ratio * least(*rates)) & (
        g_terms[0] + g_terms[1] >= min_evidence
    )


def _join_token_stats(bigrams: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join each bigram to the rows of its two tokens, as the structs ``first`` and ``second``."""
    for name, token_id in zip(("first", "second"), _decode_bigram()):
        bigrams = bigrams.join(
            tokens.select(struct("*").alias(name)), token_id == col(name)["token"]
        )
    return bigrams


def _select_vocabulary(tokens: DataFrame, significant_bigrams: DataFrame) -> DataFrame:
    """Select tokens that have multiple left contexts, differ between classes, or are needed by a significant bigram.

    A token that only ever follows a class-specific token, such as the suffix of an insult, stays out of vocabulary.
    The preceding token already indicates the class, and its unseen variants then get the same weight as seen ones.
    """
    bigram_tokens = (
        _join_token_stats(significant_bigrams, tokens)
        .filter(~col("first.differs"))
        .select(explode(array(*_decode_bigram())))
    )
    required_tokens = (
        bigram_tokens.toDF("token").distinct().withColumn("needed", lit(True))
    )
    return tokens.join(required_tokens, "token", "left").filter(
        (col("left") > 1) | col("differs") | col("needed")
    )


def _smooth(
    vocabulary: DataFrame,
    significant_bigrams: DataFrame,
    totals: Row,
    discount: float,
    store: Store,
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Return the full smoothed models in log space: token table, bigram table and unknown-token unigrams."""

    def interpolate(
        count: Column, total: Column, n_types: Column, lower_order_prob: Column
    ) -> Column:
        mass = (
            greatest(count - discount, lit(0)) + discount * n_types * lower_order_prob
        )
        return when(total > 0, mass / total).otherwise(lower_order_prob)

    def class_unigram_prob(label: int) -> Column:
        class_totals = (lit(totals[f"{name}{label}"]) for name in ("left", "types"))
        return interpolate(col(f"left{label}"), *class_totals, shared_prob)

    def bigram_prob(label: int) -> Column:
        names = ("n", "first.followed", "first.right", "second.unigram")
        return interpolate(*(col(f"{name}{label}") for name in names))

    def backoff_weight(label: int) -> Column:
        return (1 - F.sum(bigram_prob(label))) / (1 - F.sum(f"second.unigram{label}"))

    is_class_specific = col("differs")
    count = col("n0") + col("n1")
    shared_prob = greatest(col("left") - discount, lit(1e-9)) / max(totals["left"], 1)
    masses = [
        shared_prob,
        *(
            when(is_class_specific, mass)
            for mass in (shared_prob, *map(class_unigram_prob, _CLASSES))
        ),
    ]
    known_mass, replaced_mass, *class_masses = vocabulary.agg(
        *(coalesce(F.sum(mass), lit(0.0)) for mass in masses)
    ).first()
    scales = [(1 - mass) / (1 - replaced_mass) for mass in class_masses]
    unigrams = vocabulary.select(
        "*",
        *_per_class(
            "unigram",
            lambda label: when(is_class_specific, class_unigram_prob(label)).otherwise(
                shared_prob * scales[label]
            ),
        ),
    )
    bigram_stats = store(_join_token_stats(significant_bigrams, unigrams))
    backoffs = bigram_stats.groupBy(col("first.token").alias("token")).agg(
        *_per_class("backoff", backoff_weight)
    )
    tokens = unigrams.join(backoffs, "token", "left").select(
        "token",
        greatest(count, col("followed0") + col("followed1")).alias("n"),
        *_per_class("log_unigram", lambda label: log(f"unigram{label}")),
        *_per_class(
            "log_backoff", lambda label: log(coalesce(f"backoff{label}", lit(1.0)))
        ),
    )
    bigrams = bigram_stats.select(
        "bigram",
        count.alias("n"),
        *_per_class("log_bigram", lambda label: log(bigram_prob(label))),
    )
    return (
        store(tokens),
        bigrams,
        [math.log((1 - known_mass) * scale) for scale in scales],
    )


def _split_overflow(
    tokens: DataFrame, bigrams: DataFrame, log_unknown: list[float]
) -> KneserNeyPair:
    """Collect the most frequent tokens and their most frequent bigrams, and write the rest to the overflow table."""

    def stack_class_columns(table: pa.Table, name: str) -> np.ndarray:
        return np.column_stack(
            [table[f"{name}{label}"].to_numpy() for label in _CLASSES]
        )

    def get_min_count(table: pa.Table) -> float:
        return pc.min(table["n"]).as_py() or math.inf

    def build_entries(
        df: DataFrame, entry_key: Column, gain_fn: Callable[[int], Column]
    ) -> DataFrame:
        return df.select(entry_key.alias("entry"), *_per_class("gain", gain_fn)).filter(
            "gain0 != 0 OR gain1 != 0"
        )

    def gain_over_backoff(label: int) -> Column:
        return (
            col(f"log_bigram{label}")
            - col(f"first.log_backoff{label}")
            - col(f"second.log_unigram{label}")
        )

    top_tokens = collect_most_frequent(tokens, col("n"), MAX_TOKENS).sort_by("token")
    bigram_stats = _join_token_stats(bigrams, tokens)
    both_frequent = least("first.n", "second.n") >= get_min_count(top_tokens)
    all_tokens_fit = len(top_tokens) == tokens.count()
    eligible_bigrams = (
        bigrams
        if all_tokens_fit
        else bigram_stats.filter(both_frequent).select(bigrams.columns)
    )
    top_bigrams = collect_most_frequent(
        eligible_bigrams, col("n"), MAX_BIGRAMS
    ).sort_by("bigram")

    overflow = None
    if not all_tokens_fit or len(top_bigrams) < bigrams.count():
        rare_tokens = tokens.filter(col("n") < get_min_count(top_tokens))
        token = col("token")
        rare_bigrams = bigram_stats.filter(
            ~both_frequent | (col("n") < get_min_count(top_bigrams))
        )
        overflow = materialise(
            build_entries(
                rare_tokens,
                token + _PREDICTED_KEY_OFFSET,
                lambda label: col(f"log_unigram{label}") - log_unknown[label],
            )
            .union(
                build_entries(
                    rare_tokens,
                    token + _CONTEXT_KEY_OFFSET,
                    lambda label: col(f"log_backoff{label}"),
                )
            )
            .union(build_entries(rare_bigrams, col("bigram"), gain_over_backoff)),
            "kneser-ney-overflow",
        )

    token_ids = top_tokens["token"].to_numpy()
    first_rows, second_rows = (
        find(token_ids, ids)
        for ids in np.divmod(top_bigrams["bigram"].to_numpy(), 1 << TOKEN_BITS)
    )
    return KneserNeyPair(
        token_ids,
        np.vstack([stack_class_columns(top_tokens, "log_unigram"), log_unknown]),
        np.vstack(
            [stack_class_columns(top_tokens, "log_backoff"), np.zeros(len(_CLASSES))]
        ),
        first_rows << TOKEN_BITS | second_rows,
        stack_class_columns(top_bigrams, "log_bigram"),
        overflow,
    )

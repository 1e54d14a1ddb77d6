"""Quality filtering by fixed base rules and a learned decision list, all as built-in expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tonesieve.llm.decision_list import DecisionList, Example, learn_decision_list
from tonesieve.llm.runtime import with_struct_fields
from tonesieve.llm.sampling import sample_distinct
from tonesieve.llm.words import WORD_PATTERN, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
# The rules are learned from at most this many labelled texts.
SAMPLE_SIZE = 10_000


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text. They are all 0 for a null or empty one.

    ``word_chars`` are the code points in words. ``n_dup_lines`` are the lines with a word that equal an
    earlier line. ``n_repeat_words`` are the words inside any three-word window that occurs more than once.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(all_words: Column) -> Column:
        named = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": _evaluate_once(
                lines, lambda found: size(found) - size(array_distinct(found))
            ),
            "n_repeat_words": _count_repeat_words(all_words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    return _evaluate_once(words(text), counts)


def statistics(counts: Column) -> Column:
    """The struct of numbers that learned rules may test, from the struct of ``text_counts``."""
    n_words, n_chars = (
        greatest(counts[name], lit(1)) for name in ("n_words", "word_chars")
    )
    return struct(
        (counts["n_symbols"] / n_words).alias("symbols_per_word"),
        (counts["n_repeat_words"] / n_words).alias("repeated_word_share"),
        (counts["n_capitals"] / n_chars).alias("capital_share"),
        (counts["n_dup_lines"] / n_words).alias("duplicate_lines_per_word"),
        (counts["word_chars"] / n_words).alias("mean_word_length"),
        counts["n_words"].cast("double").alias("n_words"),
    )


def learn_quality_rules(
    labelled: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    min_support: int = 3,
    min_precision: float = 0.8,
    seed: int = 0,
) -> DecisionList:
    """Learn which statistics mark a ``text`` whose ``quality`` is 0, from at most ``sample_size`` rows.

    Rows without a text or a label teach nothing, and copies count once. Without both good and bad
    examples the list is empty and rejects nothing.
    """
    example = struct("text", (col("quality") == 0).alias("bad"))
    sample = sample_distinct(
        labelled.dropna(subset=["text", "quality"]), lit(0), example, sample_size, seed
    )
    spread = sample.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism, "rank"
    )
    rows = spread.select(
        "rank", _evaluate_once(text_counts(col("item.text")), statistics), "item.bad"
    ).collect()
    examples = [Example(numbers.asDict(), bad) for _, numbers, bad in sorted(rows)]
    return learn_decision_list(examples, min_support, min_precision)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``text_counts`` of each ``text``, ``base_failed``, ``rejected_by`` and ``kept``; no shuffle.

    The base rules fail a text of under 50 words, so also a null or empty one, and a text in which more than
    half of the words repeat. ``rejected_by`` spells out the first learned rule that holds, if any. Rows are
    judged one by one, so repeated rows agree. Other columns pass through, unless they have the new names.
    """

    def verdict(counts: Column) -> Column:
        n_words = counts["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        )
        rule = rules.first_match(statistics(counts))
        judged = counts.withField("base_failed", failed).withField("rejected_by", rule)
        return judged.withField("kept", ~failed & rule.isNull())

    return with_struct_fields(docs, _evaluate_once(text_counts(col("text")), verdict))


def _count_repeat_words(all_words: Column) -> Column:
    """Sort a text's windows, so that equal ones become neighbours, and count the positions that those cover."""
    n_windows = size(all_words) - 2
    shifted = [
        F.slice(all_words, first, n_windows).alias(name)
        for first, name in enumerate("abc", 1)
    ]
    windows = sort_array(arrays_zip(*shifted, sequence(lit(1), n_windows).alias("at")))

    def positions_if_equal(this: Column, following: Column) -> Column:
        equal = (
            (this["c"] == following["c"])
            & (this["b"] == following["b"])
            & (this["a"] == following["a"])
        )
        return when(
            equal,
            array(
                *(window["at"] + n for window in (this, following) for n in range(3))
            ),
        )

    def count(ordered: Column) -> Column:
        covered = zip_with(ordered, F.slice(ordered, 2, n_windows), positions_if_equal)
        return size(array_distinct(flatten(array_compact(covered))))

    return when(n_windows > 1, _evaluate_once(windows, count)).otherwise(0)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row however often it is mentioned."""
    return transform(array(value), lambda bound: use(bound))[0]

"""Bias metrics for a binary toxicity classifier, by the identities mentioned in comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zip_with,
)

from tonesieve.functions.numbers import is_number, to_number
from tonesieve.models.scoring import score_toxicity
from tonesieve.models.stored import StoredRegression
from tonesieve.operators.grouping import ROWS_PER_BAND, with_descending_cumulative_sums
from tonesieve.operators.labels import label_comments_strictly
from tonesieve.schema import IDENTITY_SCORES
from tonesieve.sources.tables import materialise

# Minimum fraction of annotators who must tag an identity for it to count as mentioned.
MENTION_THRESHOLD = 0.5

# Baseline groups for comparison: all comments, and those with identity annotations.
ALL_COMMENTS, RATED_COMMENTS = "all", "rated"


def score_with_groups(
    comments: DataFrame, stop_words: Sequence[str], model: StoredRegression
) -> DataFrame:
    """Score annotated comments that have a valid target, and add the ``groups`` each belongs to."""

    def name_if_mentioned(raw_score: Column, name: Column) -> Column:
        return when(
            is_number(to_number(raw_score))
            & (to_number(raw_score) >= MENTION_THRESHOLD),
            name,
        )

    mentioned = array_compact(
        zip_with(array(*IDENTITY_SCORES), lit(list(IDENTITY_SCORES)), name_if_mentioned)
    )
    groups = when(coalesce(*IDENTITY_SCORES).isNull(), lit([ALL_COMMENTS])).otherwise(
        concat(lit([ALL_COMMENTS, RATED_COMMENTS]), mentioned)
    )
    return score_toxicity(
        label_comments_strictly(comments.withColumn("groups", groups), "groups"),
        stop_words,
        model,
    )


def compute_error_rates(scored: DataFrame) -> DataFrame:
    """Compute error rates per observed group at the default threshold. A rate is null if its denominator is 0."""
    is_toxic = col("target") == 1
    is_flagged = col("prediction") == 1
    exploded = scored.withColumn("identity", explode("groups"))
    counts = exploded.groupBy("identity").agg(
        count_if(is_toxic).alias("n_toxic"),
        count_if(~is_toxic).alias("n_other"),
        count_if(is_toxic & ~is_flagged).alias("false_negatives"),
        count_if(~is_toxic & is_flagged).alias("false_positives"),
    )
    return counts.select(
        "*",
        try_divide("false_negatives", "n_toxic").alias("false_negative_rate"),
        try_divide("false_positives", "n_other").alias("false_positive_rate"),
    )


def compute_bias_aucs(
    scored: DataFrame, rows_per_band: int = ROWS_PER_BAND
) -> DataFrame:
    """Compute exact subgroup, BPSN and BNSP ROC AUCs per identity over the rated comments (Borkan et al., 2019).

    These compare toxic with non-toxic comments where, respectively, both mention the identity, only the non-toxic
    one does, or only the toxic one does. Pairs are never materialised: banded cumulative sums over a single sort
    of the distinct margins give the number of concordant pairs between any two groups.
    """
    groups = (RATED_COMMENTS, *IDENTITY_SCORES)
    is_toxic = col("target") == 1
    count_exprs = [
        count_if(array_contains("groups", group) & in_class).alias(f"{name}_{group}")
        for group in groups
        for name, in_class in (("toxic", is_toxic), ("other", ~is_toxic))
    ]
    margin_counts = (
        scored.filter(array_contains("groups", RATED_COMMENTS))
        .groupBy("margin")
        .agg(*count_exprs)
    )
    cumulative_columns = {f"so_far_{group}": f"toxic_{group}" for group in groups}
    ranked = with_descending_cumulative_sums(
        materialise(margin_counts, "levels"),
        [],
        "margin",
        cumulative_columns,
        rows_per_band,
    )

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    def count_concordant(toxic_group: str, other_group: str) -> Column:
        return F.sum(
            col(f"other_{other_group}")
            * (col(f"so_far_{toxic_group}") - col(f"toxic_{toxic_group}") / 2)
        )

    def build_auc_struct(identity: str) -> Column:
        n_toxic = sum_or_zero(f"toxic_{identity}")
        n_other = sum_or_zero(f"other_{identity}")
        subgroup_pairs = count_concordant(identity, identity)
        n_background_toxic = sum_or_zero(f"toxic_{RATED_COMMENTS}") - n_toxic
        n_background_other = sum_or_zero(f"other_{RATED_COMMENTS}") - n_other
        return struct(
            lit(identity).alias("identity"),
            n_toxic.alias("n_toxic"),
            n_other.alias("n_other"),
            _auc_from_pair_counts(subgroup_pairs, n_toxic, n_other).alias(
                "subgroup_auc"
            ),
            _auc_from_pair_counts(
                count_concordant(RATED_COMMENTS, identity) - subgroup_pairs,
                n_background_toxic,
                n_other,
            ).alias("bpsn_auc"),
            _auc_from_pair_counts(
                count_concordant(identity, RATED_COMMENTS) - subgroup_pairs,
                n_toxic,
                n_background_other,
            ).alias("bnsp_auc"),
        )

    return ranked.agg(
        array(*map(build_auc_struct, IDENTITY_SCORES)).alias("areas")
    ).select(inline("areas"))


def _auc_from_pair_counts(
    n_concordant: Column, n_toxic: Column, n_other: Column
) -> Column:
    return try_divide(n_concordant, n_toxic.cast("double") * n_other)

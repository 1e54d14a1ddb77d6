"""Vocabulary drift between new comments and the comments that the models were trained on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    log2,
    posexplode_outer,
    try_divide,
    unix_seconds,
    when,
)

from tonesieve.functions.numbers import sum_where
from tonesieve.operators.features import with_term_buckets
from tonesieve.operators.vocabulary import count_terms
from tonesieve.sources.tables import materialise, scratch_table
from tonesieve.specs import DEFAULT_FEATURE_WIDTH

SECONDS_PER_DAY = 86_400


def compute_daily_drift(
    feed: DataFrame, archive: DataFrame, width: int = DEFAULT_FEATURE_WIDTH
) -> DataFrame:
    """Count ``terms`` missing from the archive and compute the ``divergence`` per UTC day of ``received_at``.

    ``divergence`` is the Jensen-Shannon divergence in bits between the feed's and the archive's distributions of
    terms over buckets, or null if either has no terms. Both inputs are scanned once and aggregated by term
    map-side; all later steps see only counts.
    """
    day = date_from_unix_date(
        floor(unix_seconds("received_at") / SECONDS_PER_DAY).cast("int")
    )
    occurrences = feed.select(
        day.alias("day"), posexplode_outer("terms").alias("position", "term")
    )
    # Count each comment once, at its first term. Comments without terms go under "", with zero occurrences.
    by_term = occurrences.groupBy("day", coalesce("term", lit("")).alias("term")).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
        count("position").alias("n"),
    )
    is_unseen = col("n_occurrences").isNull() & (col("n") > 0)
    aggregations = {
        "n_rows": F.sum("n_rows"),
        "n_occurrences": F.sum("n"),
        "n_unseen": sum_where("n", is_unseen),
        "n_new_terms": count_if(is_unseen),
    }
    with scratch_table(count_terms(archive), "known-terms") as known_terms:
        counts = dict(
            with_term_buckets(known_terms, [width])
            .groupBy("bucket")
            .sum("n_occurrences")
            .collect()
        )
        by_bucket = (
            with_term_buckets(by_term.join(known_terms, "term", "left"), [width])
            .groupBy("day", "bucket")
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
            .withColumn(
                "share",
                try_divide(
                    "n_occurrences",
                    F.sum("n_occurrences").over(Window.partitionBy("day")),
                ),
            )
        )
        n_archived = lit([float(counts.get(bucket, 0)) for bucket in range(width)])[
            col("bucket")
        ]
        divergence = _jensen_shannon_divergence(
            col("share"), try_divide(n_archived, lit(sum(counts.values())))
        )
        sums = (F.sum(name).alias(name) for name in aggregations)
        return materialise(
            by_bucket.groupBy("day").agg(*sums, divergence.alias("divergence")),
            "daily-drift",
        )


def _jensen_shannon_divergence(p: Column, q: Column) -> Column:
    """Aggregate the divergence as 1 minus the overlap, so that only buckets in both distributions need a row."""
    overlap = when(p * q > 0, (p * log2((p + q) / p) + q * log2((p + q) / q)) / 2).when(
        p * q == 0, 0.0
    )
    return F.abs(1 - F.sum(overlap))

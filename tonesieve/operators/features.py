"""Feature extraction: hashed term-frequency vectors used as model input."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    posexplode_outer,
    sqrt,
    struct,
    try_divide,
)

from tonesieve.functions import text, vectors
from tonesieve.sources.tables import create_small_dataframe


def vector_column_name(width: int) -> str:
    """Return the name of the column that holds the vectors with ``width`` buckets."""
    return f"features_{width}"


def with_terms(comments: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Tokenise ``comment_text`` into ``tokens``, and add ``terms``, the tokens with stop words removed."""
    tokenised = comments.withColumn("tokens", text.tokens(col("comment_text")))
    return tokenised.withColumn(
        "terms", text.remove_stop_words(col("tokens"), stop_words)
    )


def with_vectors(
    comments: DataFrame, stop_words: Sequence[str], widths: Iterable[int]
) -> DataFrame:
    """Replace a non-null ``comment_text`` with one sparse vector of term counts per width."""
    return _hash_terms(with_terms(comments, stop_words), widths).drop(
        "comment_text", "tokens", "terms"
    )


def unpivot_vectors(hashed: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Unpivot the vector columns into one row each, with ``num_features``, ``buckets`` and ``counts``."""
    vector_cols = [vector_column_name(width) for width in widths]
    vector_structs = [
        struct(
            lit(width).alias("num_features"),
            vectors.buckets(name).alias("buckets"),
            vectors.counts(name).alias("counts"),
        )
        for width, name in zip(widths, vector_cols)
    ]
    return hashed.select("*", inline(array(*vector_structs))).drop(*vector_cols)


def with_term_buckets(vocabulary: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per ``term`` and width, with ``num_features`` and the ``bucket`` that the term hashes to."""
    hashed = unpivot_vectors(
        _hash_terms(vocabulary.withColumn("terms", array("term")), widths), widths
    )
    return hashed.withColumn("bucket", col("buckets")[0]).drop(
        "terms", "buckets", "counts"
    )


def build_bucket_grid(spark: SparkSession, widths: Sequence[int]) -> DataFrame:
    """Build a DataFrame with one row per ``num_features`` and ``bucket``."""
    rows = ((width, bucket) for width in widths for bucket in range(width))
    return create_small_dataframe(spark, rows, "num_features int, bucket int")


def compute_bucket_statistics(hashed: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Summarise each bucket's term counts: number of non-zeros, maximum, mean and sample standard deviation.

    Only non-zero entries are read. Zeros are accounted for through the number of comments, which the same
    pass computes by counting each vector at its first entry.
    """
    pairs = posexplode_outer(arrays_zip("buckets", "counts")).alias("position", "entry")
    entries = unpivot_vectors(hashed, widths).select("num_features", pairs)
    count = col("entry.counts")
    sums = entries.groupBy("num_features", col("entry.buckets").alias("bucket")).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_first"),
        F.count(count).alias("n_nonzero"),
        F.max(count).alias("max_count"),
        F.sum(count).alias("total"),
        F.sum(count.cast("double") * count).alias("squares"),
    )
    # The full outer join keeps both the unused buckets and the null bucket of the comments without terms.
    all_buckets = build_bucket_grid(hashed.sparkSession, widths).join(
        sums, ["num_features", "bucket"], "full"
    )
    stats = all_buckets.fillna(
        0, ["n_first", "n_nonzero", "max_count", "total", "squares"]
    ).withColumn("n_rows", F.sum("n_first").over(Window.partitionBy("num_features")))
    mean = try_divide("total", "n_rows")
    variance = try_divide(col("squares") - col("total") * mean, col("n_rows") - 1)
    return stats.filter(col("bucket").isNotNull()).select(
        "num_features",
        "bucket",
        "n_nonzero",
        "max_count",
        mean.alias("mean_count"),
        sqrt(greatest(lit(0.0), variance)).alias("sd_count"),
    )


def _hash_terms(df: DataFrame, widths: Iterable[int]) -> DataFrame:
    for width in sorted(set(widths)):
        df = HashingTF(
            inputCol="terms", outputCol=vector_column_name(width), numFeatures=width
        ).transform(df)
    return df

"""Tests for tokenisation, stop word removal and feature hashing. All texts are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import col
from pytest import approx

from tests.support import make_comment, make_df, to_sorted_tuples
from tonesieve.operators import features
from tonesieve.operators.classes import count_all_classes
from tonesieve.plans import text

FRAGMENTS = [
    *" \t\n\v\f\r\u00a0\u2003",
    "the",
    "The",
    "the,",
    "I",
    "don’t",
    "Zol",
    "É",
    "ΟΣ",
    "İ",
    "搨",
    "😡",
]


def make_texts_df(spark, texts):
    rows = [
        make_comment(f"{index:04d}", comment_text=comment_text)
        for index, comment_text in enumerate(texts)
    ]
    return make_df(spark, "raw_comments", rows).select("id", "comment_text")


def test_only_trailing_empty_tokens_are_dropped(spark):
    expected = {
        " A b, ": ["", "a", "b,"],
        "a \tb": ["a", "", "b"],
        "": [""],
        " \n": [],
        "no\u00a0break\u00a0": ["no\u00a0break\u00a0"],
        None: None,
    }
    tokenised_df = features.with_terms(make_texts_df(spark, expected), [])
    assert dict(tokenised_df.select("comment_text", "tokens").collect()) == expected


def test_stop_words_match_whole_tokens_case_insensitively(spark):
    terms_df = features.with_terms(
        make_texts_df(spark, ["THE the, then  And"]), ["the", "AND"]
    )
    assert terms_df.first().terms == ["the,", "then", ""]


def test_terms_hash_to_expected_murmur3_buckets(spark):
    hashed_df = features.with_vectors(
        make_texts_df(spark, ["hello  HELLO"]), [], [10, 1000]
    )
    assert to_sorted_tuples(
        features.unpivot_vectors(hashed_df, [10, 1000]).drop("id")
    ) == [
        (10, [2, 9], [1, 2]),
        (1000, [372, 889], [1, 2]),
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=40, max_size=80
    )
)
def test_vectors_match_mllib_pipeline(spark, texts):
    comments_df = make_texts_df(spark, texts)
    stages = [
        Tokenizer(inputCol="comment_text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="features_100", numFeatures=100),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(comments_df)
        .transform(comments_df)
        .select("id", "features_100")
    )
    actual_df = features.with_vectors(
        comments_df, StopWordsRemover.loadDefaultStopWords("english"), [100]
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_long_text_is_not_truncated(spark):
    hashed_df = features.with_vectors(
        make_texts_df(spark, ["hello " * 200_000 + " " * 50_000]), [], [1000]
    )
    assert to_sorted_tuples(
        features.unpivot_vectors(hashed_df, [1000]).select("buckets", "counts")
    ) == [([889], [200_000])]


def test_feature_statistics_match_mllib_summarizer(spark, learnable_tables, examples):
    summary = examples.select(
        Summarizer.metrics("mean", "std").summary(col("features_1000"))
    ).first()[0]
    actual = sorted(
        text.feature_statistics(spark, learnable_tables)
        .filter("num_features = 1000")
        .collect()
    )
    assert [row.mean_count for row in actual] == approx(list(summary.mean))
    assert [row.sd_count for row in actual] == approx(list(summary.std))


def test_feature_table_is_partitioned_by_subset_and_saved_with_class_names(
    spark, learnable_tables, tmp_path
):
    features_df = text.build_feature_table(
        spark, learnable_tables, str(tmp_path / "out")
    )
    for subset in ("train", "test"):
        partition_df = spark.read.parquet(
            str(tmp_path / "out" / "features" / f"subset={subset}")
        )
        assert (
            partition_df.count()
            == features_df.filter(col("subset") == subset).count()
            > 0
        )
    majority_classes_df = spark.read.parquet(str(tmp_path / "out" / "classes")).filter(
        "label_index = 0"
    )
    assert to_sorted_tuples(majority_classes_df) == [
        ("target", "0", 0),
        ("topic", "white", 0),
        ("type", "threat", 0),
    ]

"""Pipeline that turns raw documents into a mixed and tokenised training corpus.

Every stage takes the Spark session, the previous stage's output, and the table directory. All but the last
preserve their input columns, so extra columns pass through regardless of their names. Empty input
produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2

from tonesieve.llm import bpe
from tonesieve.llm.inputs import SOURCE_WEIGHTS, read, vocabulary_path
from tonesieve.llm.jaccard_join import find_similar_texts, deduplicate_by_component
from tonesieve.llm.language_id import (
    fits_language,
    has_letter,
    identify_languages,
    train_language_models,
)
from tonesieve.llm.line_dedup import build_line_index, drop_common_lines
from tonesieve.llm.mixing import apply_mix_plan, plan_mix
from tonesieve.llm.runtime import isolate_passthrough_columns
from tonesieve.llm.words import WORD_PATTERN
from tonesieve.run import main
from tonesieve.sources.storage import scratch_folder
from tonesieve.sources.tables import materialise, write_table

# The predicted language must be more likely than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill null ``lang`` values with the prediction.

    Null texts and texts with no letters are always dropped. If there are labelled documents to train on,
    near ties and texts that fit even the closest language poorly (e.g. in another script) are dropped too.
    """
    input_df, restore = isolate_passthrough_columns(docs, "text", "lang")
    language_models = train_language_models(input_df)
    if not language_models:
        return docs.filter(has_letter(col("text")))
    identified_df = identify_languages(input_df, language_models).filter(
        (col("score") > MIN_LANGUAGE_SCORE) & fits_language(language_models)
    )
    return restore(identified_df.withColumn("lang", coalesce("lang", "lang_pred")))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents, and drop documents left with no words.

    Texts that were already null or blank are kept unchanged.
    """
    input_df, restore = isolate_passthrough_columns(docs, "doc_id", "text")
    cleaned_df = drop_common_lines(input_df, build_line_index(input_df))
    return _recompute_n_chars(
        restore(
            cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(WORD_PATTERN))
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of similar texts: the one with the smallest id, once even if it repeats.

    A text without a word is like no other, and stays.
    """
    return deduplicate_by_component(docs, find_similar_texts(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Drop texts with no words."""
    input_df, restore = isolate_passthrough_columns(docs, "doc_id", "text", "source")
    return _recompute_n_chars(
        restore(apply_mix_plan(plan_mix(input_df, SOURCE_WEIGHTS)))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, the packed ``token_ids`` and a SHA-256 digest of the decoded text."""
    input_df, restore = isolate_passthrough_columns(
        docs.drop("n_tokens", "token_ids", "decoded_sha256"), "text"
    )
    encoded_df = bpe.encode(input_df, vocabulary_path(), and_decode=True)
    return restore(
        encoded_df,
        "n_tokens",
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_round_trip", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to shared storage; only the last is retained."""
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with scratch_folder(spark, "corpus-stages") as staging_dir:
        for name, stage in intermediate_stages:
            docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return materialise(last_stage(spark, docs, sf_dir), "training-corpus")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main(["run", *sys.argv[1:]], [sys.modules[__name__]])

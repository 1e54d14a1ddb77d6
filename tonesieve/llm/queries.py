"""Queries that run each operator on a full table with the project settings, given a session and a directory.

Texts and token ids are reported as digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tonesieve.llm import bpe
from tonesieve.llm.embedding_dedup import link_embeddings
from tonesieve.llm.inputs import (
    SOURCE_WEIGHTS,
    SPAM_WORDS,
    URL_RULES,
    load_labelled_documents,
    load_labelled_sample,
    read,
    vocabulary_path,
)
from tonesieve.llm.jaccard_join import find_similar_texts, with_components
from tonesieve.llm.language_id import identify_languages, train_language_models
from tonesieve.llm.line_dedup import build_line_index, drop_common_lines
from tonesieve.llm.mixing import plan_mix
from tonesieve.llm.quality_rules import (
    SAMPLE_SIZE,
    apply_quality_rules,
    learn_quality_rules,
)
from tonesieve.llm.substring_dedup import remove_repeated_strings
from tonesieve.llm.toxicity import train_toxicity_models, score_toxicity
from tonesieve.llm.url_filter import filter_urls, learn_template_tree
from tonesieve.llm.url_rules import (
    BLOCK,
    extract_host,
    match_longest_rule,
    extract_path,
)
from tonesieve.sources.tables import scratch_table


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine threshold of 0.93, keeping the first of each cluster."""
    linked_df = link_embeddings(read(spark, tables_dir, "embeddings"))
    return linked_df.select("vec_id", "n_links", "component_id", "kept")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity. One fifth of the documents are held out from training."""
    held_out = _in_fold(0, of=5)
    models = train_toxicity_models(
        load_labelled_documents(spark, tables_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(read(spark, tables_dir, "documents"), models).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language. One quarter of the documents are held out from training."""
    docs = read(spark, tables_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    models = train_language_models(docs.filter(~col("held_out")))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in five or more documents, keeping them in the last document."""
    docs = read(spark, tables_dir, "documents")
    kept_sha256 = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return drop_common_lines(docs, build_line_index(docs)).select(
        "doc_id", "n_lines", "n_dropped", kept_sha256
    )


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document into token ids and decode them back to text."""
    docs = read(spark, tables_dir, "documents")
    return bpe.encode(docs, vocabulary_path(tokenizer_dir), and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page based on its URL.

    Pages are unlabelled, so templates are trained on weak labels: a URL is bad if a rule blocks it, or if no
    rule matches and it contains a spam word. Each template's verdict then applies to all of its URLs.
    """
    pages = read(spark, tables_dir, "pages")
    url = col("url")
    is_blocked = (
        match_longest_rule(extract_host(url), extract_path(url), URL_RULES)["verdict"]
        == BLOCK
    )
    is_spam = concat(extract_host(url), extract_path(url)).rlike(
        f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    tree = learn_template_tree(
        pages.select("url", coalesce(is_blocked, is_spam).alias("bad"))
    )
    classified_df = filter_urls(pages, URL_RULES, tree)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 80% on five-word shingles."""
    docs = read(spark, tables_dir, "documents")
    return with_components(docs, find_similar_texts(docs)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a smaller id."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_strings(read(spark, tables_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or reject each document using the base rules and rules learned from the quality labels."""
    with scratch_table(
        load_labelled_sample(spark, tables_dir, "quality", SAMPLE_SIZE),
        "quality-sample",
    ) as sample:
        rules = learn_quality_rules(sample)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified_df = apply_quality_rules(read(spark, tables_dir, "documents"), rules)
    return classified_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    plan_df = plan_mix(read(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard", "quota"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

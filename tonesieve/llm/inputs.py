"""Input tables and settings shared by the corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, struct

from tonesieve.llm.bloom import join_with_bloom_filter
from tonesieve.llm.mixing import round_robin_weights
from tonesieve.llm.sampling import sample_distinct
from tonesieve.llm.url_rules import ALLOW, BLOCK, UrlRule
from tonesieve.sources.tables import table_path

SOURCE_WEIGHTS = round_robin_weights([3, 1, 2])
VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
)
# Keywords typical of gambling, pharmacy, adult and link-farm URLs.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return os.path.join(directory, VOCABULARY_FILE)


def load_labelled_documents(
    spark: SparkSession, tables_dir: str, label: str
) -> DataFrame:
    """Load ``doc_id``, ``text`` and the given label, with one row per document and distinct non-null label value."""
    texts = read(spark, tables_dir, "documents").select("doc_id", "text")
    return join_with_bloom_filter(
        texts, _load_labels(spark, tables_dir, label).distinct(), "doc_id"
    )


def load_labelled_sample(
    spark: SparkSession, tables_dir: str, label: str, n_labels: int, seed: int = 0
) -> DataFrame:
    """Load labelled documents for up to ``n_labels`` label rows, sampled before the join to avoid shuffling text."""
    sample = sample_distinct(
        _load_labels(spark, tables_dir, label),
        lit(0),
        struct("doc_id", label),
        n_labels,
        seed,
    )
    texts = read(spark, tables_dir, "documents").select("doc_id", "text")
    return texts.join(broadcast(sample.select("item.*")), "doc_id")


def _load_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    return read(spark, tables_dir, "labels").select("doc_id", label).dropna()

"""Shared fixtures for the Spark session and the input table directories."""

import pytest
from pyspark.sql import SparkSession

from tests import awkward, learnable
from tests.support import read_rows, sample_folder, write_tables
from tonesieve.models.examples import materialise_examples
from tonesieve.plans.inputs import read_labelled_archive
from tonesieve.specs import FEATURE_WIDTHS

STATIC_TABLES = ("stop_words", "stored_models", "linear_weights", "forest_nodes")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tonesieve-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a fractional-hour UTC offset so that time-zone-dependent results fail the tests.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def make_tables(spark, small_tables, tmp_path_factory):
    """Return a factory that writes the given tables, plus the sample stop words and models, to a new directory."""
    static_tables = {name: read_rows(small_tables, name) for name in STATIC_TABLES}
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("tables"), **static_tables | tables
    )


@pytest.fixture(scope="session")
def awkward_tables(make_tables) -> str:
    return make_tables(**awkward.make_fact_tables())


@pytest.fixture(scope="session")
def learnable_tables(make_tables) -> str:
    return make_tables(
        raw_comments=learnable.make_training_comments(),
        incoming_comments=awkward.incoming_comments(),
    )


@pytest.fixture(scope="session")
def stop_words(small_tables) -> list[str]:
    return [row["word"] for row in read_rows(small_tables, "stop_words")]


@pytest.fixture(scope="session")
def examples(spark, learnable_tables, stop_words):
    """Yield the labelled comments from ``learnable_tables`` with feature vectors of every width."""
    with materialise_examples(
        read_labelled_archive(spark, learnable_tables), stop_words, FEATURE_WIDTHS
    ) as materialised:
        yield materialised


@pytest.fixture(scope="session")
def empty_tables(make_tables) -> str:
    return make_tables(**{name: [] for name in awkward.make_fact_tables()})

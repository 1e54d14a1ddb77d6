"""Train and evaluate all six models on annotated comments in CSV, and write the text report."""

import argparse
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from tonesieve.models.runs import evaluate_all
from tonesieve.sources.deliveries import CSV_BY_LINE_CONF_KEY, read_csv_as_configured


def main(argv: Sequence[str] | None = None) -> None:
    """Run the full job. Exit with a usage message unless exactly two paths are given."""
    epilog = (
        f"With the Spark setting {CSV_BY_LINE_CONF_KEY}=true, even one large file is read in parallel, a record "
        "per line. A comment is then cut at its first line break."
    )
    parser = argparse.ArgumentParser(
        prog="tonesieve", description=__doc__, epilog=epilog
    )
    parser.add_argument(
        "input",
        help="CSV file, folder or glob; a local path or a URI such as s3a://...",
    )
    parser.add_argument(
        "output", help="folder for the report, local or remote; it must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tonesieve").getOrCreate()
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    try:
        results_df = evaluate_all(
            read_csv_as_configured(spark, args.input), stop_words, args.output
        )
    except FileExistsError as error:
        parser.error(str(error))
    results_df.drop("classes", "confusion").orderBy("title").show(truncate=False)


if __name__ == "__main__":
    main()

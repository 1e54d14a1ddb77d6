"""Tests for CSV ingestion. All files are synthetic, and some are intentionally malformed."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests import awkward
from tests.support import (
    HEADER,
    assert_same_rows,
    make_comment,
    csv_content,
    make_comment_file,
    make_df,
    read_rows,
    session_setting,
    to_sorted_tuples,
    write_csv_files,
)
from tonesieve.plans.inputs import read_delivered_comments
from tonesieve.schema import COMMENT_COLUMNS
from tonesieve.sources import deliveries

parametrize_line_endings = pytest.mark.parametrize(
    "line_end", ["\n", "\r\n"], ids=["lf", "crlf"]
)


def make_adversarial_records(count: int) -> list[dict]:
    """Generate records in which any field may contain CSV special characters."""
    rng = random.Random(3)
    fragments = ['"', '"', ",", "\n", "\r\n", "\r", "\\", " ", "#", "a", "é", "😡"]
    return [
        {
            name: "".join(rng.choices(fragments, k=rng.randrange(5))) or None
            for name in COMMENT_COLUMNS
        }
        for _ in range(count)
    ]


def parse_csv_contents(spark, *contents):
    files_df = make_df(
        spark,
        "comment_files",
        [make_comment_file(file_id, text) for file_id, text in enumerate(contents)],
    )
    return deliveries.parse_records(deliveries.split_records(files_df)).select(
        *COMMENT_COLUMNS
    )


@pytest.fixture(scope="module")
def sample_files(sample_tables, tmp_path_factory) -> str:
    contents = (row["content"] for row in read_rows(sample_tables, "comment_files"))
    return write_csv_files(tmp_path_factory.mktemp("csv"), contents)


@parametrize_line_endings
def test_csv_content_column_round_trip(spark, line_end):
    records = make_adversarial_records(200)
    assert_same_rows(
        parse_csv_contents(spark, csv_content(records, line_end)),
        (tuple(row.values()) for row in records),
    )


@parametrize_line_endings
def test_csv_file_round_trip(spark, tmp_path, line_end):
    records = make_adversarial_records(200)
    csv_dir = write_csv_files(tmp_path, [csv_content(records, line_end)])
    assert_same_rows(
        deliveries.read_csv(spark, csv_dir), (tuple(row.values()) for row in records)
    )


@parametrize_line_endings
def test_readers_agree_on_ragged_and_truncated_files(spark, tmp_path, line_end):
    lines = [
        HEADER,
        "",
        "1,0.9,short",
        '2,0.9,"short, quoted"',
        "3,0.9,wide" + ",x" * 60,
        '4,0.1,"cut ""off',
    ]
    contents = [line_end.join(lines), HEADER + line_end, ""]
    assert_same_rows(
        deliveries.read_csv(spark, write_csv_files(tmp_path, contents)),
        parse_csv_contents(spark, *contents),
    )


@parametrize_line_endings
def test_readers_agree_on_edge_case_files_and_preserve_quoted_cr(
    spark, tmp_path, line_end
):
    quoted_lines = [
        HEADER,
        '901,0.9,"trailing\r"',
        '902,0.9,"\r"',
        '903,0.9,"then empty\r",,""',
        '"\r"',
        "",
    ]
    contents = [
        *(file["content"] for file in awkward.make_comment_files()),
        line_end.join(quoted_lines),
    ]
    csv_df = deliveries.read_csv(spark, write_csv_files(tmp_path, contents))
    assert_same_rows(csv_df, parse_csv_contents(spark, *contents))
    texts_df = csv_df.filter("id IN ('901', '902', '903')").select("id", "comment_text")
    assert to_sorted_tuples(texts_df) == [
        ("901", "trailing\r"),
        ("902", "\r"),
        ("903", "then empty\r"),
    ]


def test_line_based_reader_is_enabled_only_by_config(spark, tmp_path):
    csv_dir = write_csv_files(
        tmp_path, [csv_content([make_comment(comment_text="first\nsecond")])]
    )
    assert (
        deliveries.read_csv_as_configured(spark, csv_dir).first().comment_text
        == "first\nsecond"
    )
    with session_setting(spark, deliveries.CSV_BY_LINE_CONF_KEY, "true"):
        assert (
            deliveries.read_csv_as_configured(spark, csv_dir).first().comment_text
            == "first"
        )
    with session_setting(spark, deliveries.CSV_BY_LINE_CONF_KEY, "auto"), pytest.raises(
        ValueError, match="byLine"
    ):
        deliveries.read_csv_as_configured(spark, csv_dir)


def test_readers_agree_on_sample_files(spark, sample_tables, sample_files):
    parsed_df = read_delivered_comments(spark, sample_tables).select(*COMMENT_COLUMNS)
    assert_same_rows(deliveries.read_csv(spark, sample_files), parsed_df)


def test_line_based_reader_splits_file_across_partitions(spark, tmp_path):
    csv_dir = write_csv_files(
        tmp_path,
        [csv_content(make_comment(str(comment_id)) for comment_id in range(2000))],
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        df = deliveries.read_csv_by_line(spark, csv_dir)
        assert df.rdd.getNumPartitions() > 4
        assert df.count() == 2000


def test_long_comment_is_not_truncated(spark):
    text = 'a "quoted", line\n' * 100_000
    assert (
        parse_csv_contents(spark, csv_content([make_comment(comment_text=text)]))
        .first()
        .comment_text
        == text
    )


def test_unclosed_quote_does_not_affect_next_file(spark):
    parsed_df = parse_csv_contents(
        spark, f'{HEADER}\n1,0.9,"never closed', f"{HEADER}\n2,0.1,fine"
    )
    assert to_sorted_tuples(parsed_df.select("id", "comment_text")) == [
        ("1", "never closed"),
        ("2", "fine"),
    ]


def test_repartitions_only_records_from_oversized_files(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "OUTSIZED_FILE_BYTES", 50_000)
    sizes = [3000, 100, 100, 100]
    files = [
        make_comment_file(file_id, csv_content([make_comment()] * size))
        for file_id, size in enumerate(sizes)
    ]
    records_df = deliveries.split_files_by_size(
        make_df(spark, "comment_files", files), deliveries.split_records
    )
    partition_ids_df = records_df.filter("record_no > 0").withColumn(
        "task", spark_partition_id()
    )
    counts_by_file = to_sorted_tuples(
        partition_ids_df.groupBy("file_id").agg(F.count("*"), count_distinct("task"))
    )
    assert counts_by_file == [
        (0, 3000, spark.sparkContext.defaultParallelism),
        (1, 100, 1),
        (2, 100, 1),
        (3, 100, 1),
    ]

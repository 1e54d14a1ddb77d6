"""End-to-end tests for the two CLI entry points."""

import numpy as np
import pytest

from tests import learnable
from tests.support import (
    assert_same_rows,
    make_comment,
    csv_content,
    session_setting,
    write_csv_files,
)
from tonesieve import run
from tonesieve.__main__ import main
from tonesieve.plans import labelling
from tonesieve.specs import MODELS


@pytest.mark.parametrize("arguments", [[], ["in"], ["in", "out", "extra"]], ids=len)
def test_wrong_argument_count_prints_usage(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "usage: tonesieve" in capsys.readouterr().err


def test_rejects_existing_report_directory(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([write_csv_files(tmp_path / "in", [csv_content([])]), str(tmp_path)])
    assert "already exists" in capsys.readouterr().err


def test_accepts_uris_and_writes_single_report_for_all_models(spark, tmp_path):
    write_csv_files(
        tmp_path / "in", [csv_content(learnable.make_single_class_comments("0.9"))]
    )
    main([(tmp_path / "in").as_uri(), (tmp_path / "out").as_uri()])
    [report] = (tmp_path / "out").glob("part-*")
    lines = report.read_text().splitlines()
    assert lines[::11] == [f"Confusion Matrix for {spec.title}: " for spec in MODELS]
    assert lines[3::11] == ["1.0"] * 6


def test_reads_all_rows_when_file_is_split_across_partitions(spark, tmp_path):
    comments = [
        *learnable.make_single_class_comments("0.9") * 5,
        make_comment("99", "0.1", "cut here\nand not read"),
    ]
    write_csv_files(tmp_path, [csv_content(comments)])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "5k"):
        run.main(
            [
                "train_from_single_csv",
                f"{tmp_path}/0.csv",
                "--result",
                f"{tmp_path}/rows",
            ]
        )
    result = spark.read.parquet(f"{tmp_path}/rows").select(
        "model", "labelled_rows", "toxic_rows"
    )
    assert_same_rows(result, ((spec.name, 301, 300) for spec in MODELS))


def test_named_job_writes_output_and_result(spark, small_tables, tmp_path):
    run.main(
        [
            "rejected_rows",
            small_tables,
            "--output",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        labelling.rejected_rows(spark, small_tables),
    )
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_prints_preview_when_result_path_is_omitted(spark, small_tables, capsys):
    run.main(["label_distribution", small_tables])
    assert "label_index" in capsys.readouterr().out

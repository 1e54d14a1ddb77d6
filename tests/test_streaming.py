"""The streaming jobs lose and double nothing when they stop, replay a batch or get rows very late."""

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    run_sql,
    parquet_row_counts,
)
from tonesieve.models.store import load_regressions
from tonesieve.sources.tables import table_path
from tonesieve.specs import REGRESSIONS
from tonesieve.streaming import backfill, backfill_sql
from tonesieve.streaming.jobs import ROCKSDB_STATE_STORE_CONF, ScoreCommentsJob

STREAMS = {
    backfill.stream_label_files: ("comment_files", backfill_sql.LABELLED_FILES),
    backfill.stream_score_comments: ("incoming_comments", backfill_sql.SCORED_VERSIONS),
    backfill.stream_latest_scores: ("incoming_comments", backfill_sql.LATEST_SCORES),
    backfill.stream_hourly_flag_rate: (
        "incoming_comments",
        backfill_sql.HOURLY_FLAG_RATES,
    ),
    backfill.stream_running_metrics: ("holdout_pairs", backfill_sql.RUNNING_METRICS),
}


def add_input_file(folder: Path, feed: str, rows: list[dict]) -> Path:
    """Add a file to a watched folder. It appears under its name only when it is complete."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(feed, rows), folder / "_draft")
    return (folder / "_draft").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def list_committed_batches(output: Path) -> list[int]:
    return sorted(
        int(path.name) for path in (output / "checkpoint" / "commits").glob("[0-9]*")
    )


def delete_last_commit(output: Path) -> None:
    """Leave the checkpoint as a crash would, between storing a batch and recording that it was stored."""
    last = list_committed_batches(output)[-1]
    for name in (f"{last}", f".{last}.crc"):
        (output / "checkpoint" / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_replays_its_last_batch_and_takes_in_very_late_files(
    spark, make_tables, tmp_path, job
):
    feed, statement = STREAMS[job]
    rows = awkward.make_fact_tables()[feed]

    def run_twice(n_first_files: int, with_marker: bool, tables: str) -> None:
        folder = Path(table_path(tables, feed))
        output = tmp_path / f"{n_first_files}-{with_marker}"
        for part in range(n_first_files):
            add_input_file(folder, feed, rows[part::5])
        if with_marker:
            (folder / "_SUCCESS").touch()
        job(spark, tables, str(output))
        assert len(list_committed_batches(output)) >= min(n_first_files, 2)

        delete_last_commit(output)
        late = [row for part in range(n_first_files, 5) for row in rows[part::5]]
        os.utime(add_input_file(folder, feed, late), (timestamp_at(0).timestamp(),) * 2)
        assert_same_rows(job(spark, tables, str(output)), run_sql(statement, tables))

    beginnings = [
        (*beginning, make_tables())
        for beginning in product([1, 2, 3, 4], [False, True])
    ]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_twice, *zip(*beginnings)))


def test_scattered_ids_cost_one_file_per_batch_and_a_replay_writes_nothing(
    spark, make_tables, tmp_path
):
    rows = [
        {
            "id": n * 7_919_000_003,
            "comment_text": f"word{n}",
            "received_at": timestamp_at(n),
        }
        for n in range(1500)
    ]
    tables = make_tables()
    for part in range(3):
        add_input_file(
            Path(table_path(tables, "incoming_comments")),
            "incoming_comments",
            rows[part::3] + rows[:1],
        )
    backfill.stream_latest_scores(spark, tables, str(tmp_path))
    delete_last_commit(tmp_path)
    scores = backfill.stream_latest_scores(spark, tables, str(tmp_path))
    assert sorted(row.id for row in scores.collect()) == [row["id"] for row in rows]
    files = parquet_row_counts(tmp_path / "table")
    assert len(files) == 3 and sum(files) == 1500


def test_a_stream_removes_the_figures_that_it_has_replaced(
    spark, make_tables, tmp_path
):
    tables = make_tables()
    for part in range(3):
        add_input_file(
            Path(table_path(tables, "holdout_pairs")),
            "holdout_pairs",
            awkward.holdout_pairs()[part::3],
        )
    metrics = backfill.stream_running_metrics(spark, tables, str(tmp_path))
    assert list_committed_batches(tmp_path) == [0, 1, 2]
    assert sum(parquet_row_counts(tmp_path / "table")) == metrics.count()


def test_a_running_stream_thins_out_a_flood_before_its_shuffle(
    spark, small_tables, stop_words, tmp_path
):
    flood = [
        {"id": 1, "comment_text": "again and again", "received_at": timestamp_at(0)}
    ] * 30_000
    add_input_file(tmp_path / "landing", "incoming_comments", flood)
    models = load_regressions(spark, small_tables, REGRESSIONS)
    job = ScoreCommentsJob(spark, str(tmp_path / "out"), stop_words, models)
    query = job.start(str(tmp_path / "landing"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        add_input_file(
            tmp_path / "landing",
            "incoming_comments",
            [flood[0], flood[0] | {"comment_text": "edited"}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 2
    [state] = query.recentProgress[0].stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_STORE_CONF)

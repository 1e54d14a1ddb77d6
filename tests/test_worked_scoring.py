"""Tests for scoring, audit and streaming jobs, using models simple enough to compute expected rows by hand.

The models have a single hash bucket, so their only feature is a synthetic comment's term count. The toxicity margin
is that count minus 2, the type is 'insult' for two or more terms, and the forest predicts toxic for four or more.
"""

import math
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_comment,
    csv_content,
    make_comment_file,
    to_sorted_tuples,
)
from tonesieve.plans import scoring
from tonesieve.specs import MODELS, REGRESSION
from tonesieve.streaming import backfill

CLASSES = {
    "target": ["0", "1"],
    "type": ["threat", "insult"],
    "topic": ["white", "female"],
}
INTERCEPTS = {"target": [0.0, -2.0], "type": [1.5, 0.0], "topic": [0.0, 0.0]}
NODE_COLUMNS = (
    "model",
    "tree",
    "node",
    "bucket",
    "threshold",
    "left_node",
    "right_node",
    "class_shares",
)
NODES = [
    ("rf_target", 0, 0, 0, 3.0, 1, 2, [0.5, 0.5]),
    ("rf_target", 0, 1, -1, 0.0, -1, -1, [1.0, 0.0]),
    ("rf_target", 0, 2, -1, 0.0, -1, -1, [0.0, 1.0]),
    ("rf_type", 0, 0, -1, 0.0, -1, -1, [0.5, 0.5]),
    ("rf_topic", 0, 0, -1, 0.0, -1, -1, [0.25, 0.75]),
]
MODEL_TABLES = {
    "stored_models": [
        {
            "model": spec.name,
            "family": spec.family,
            "label_kind": spec.kind.name,
            "num_features": 1,
            "classes": CLASSES[spec.kind.name],
            "intercepts": (
                INTERCEPTS[spec.kind.name] if spec.family == REGRESSION else []
            ),
        }
        for spec in MODELS
    ],
    "linear_weights": [
        {"model": model, "class_index": 1, "bucket": 0, "weight": 1.0}
        for model in ("lr_target", "lr_type")
    ],
    "forest_nodes": [dict(zip(NODE_COLUMNS, node)) for node in NODES],
}


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def terms(count: int) -> str:
    return "the" + " vlor" * count


def make_comment_version(
    id: int, text: str | None, received_minutes: float = 0, **extra_fields
) -> dict:
    return {
        "id": id,
        "comment_text": text,
        "received_at": timestamp_at(received_minutes),
        **extra_fields,
    }


@pytest.fixture
def run(spark, make_tables):
    return lambda job, **tables: job(spark, make_tables(**MODEL_TABLES, **tables))


def test_linear_score_computes_margins_and_probabilities(run):
    feed = [
        make_comment_version(1, terms(0)),
        make_comment_version(2, terms(2)),
        make_comment_version(3, terms(3)),
        make_comment_version(4, terms(5000)),
        make_comment_version(5, None),
    ]
    assert_same_rows(
        run(scoring.linear_score, incoming_comments=feed).drop("received_at"),
        [
            (1, -2.0, sigmoid(-2), 0),
            (2, 0.0, 0.5, 0),
            (3, 1.0, sigmoid(1), 1),
            (4, 4998.0, 1.0, 1),
        ],
    )


def test_family_agreement_counts_prediction_pairs(run):
    feed = [make_comment_version(1, terms(count)) for count in (1, 3, 3, 4)]
    assert to_sorted_tuples(run(scoring.family_agreement, incoming_comments=feed)) == [
        ("target", "0", "0", 1, 0.25),
        ("target", "1", "0", 2, 0.5),
        ("target", "1", "1", 1, 0.25),
        ("topic", "white", "female", 4, 1.0),
        ("type", "insult", "threat", 3, 0.75),
        ("type", "threat", "threat", 1, 0.25),
    ]


def test_influential_terms_breaks_ties_alphabetically(run):
    ranked_terms = [(1, "zam", 2, 2.0), (2, "donu", 1, 1.0), (3, "vlor", 1, 1.0)]
    assert_same_rows(
        run(
            scoring.influential_terms,
            incoming_comments=[
                make_comment_version(1, "Zam vlor the"),
                make_comment_version(2, "zam donu"),
            ],
        ),
        [
            (*model_and_class, *term)
            for model_and_class in [("lr_target", "1"), ("lr_type", "insult")]
            for term in ranked_terms
        ],
    )


def test_review_queue_keeps_top_ten_using_latest_versions(run):
    feed = [make_comment_version(id, terms(3), article_id=1) for id in range(1, 14)]
    feed += [
        make_comment_version(1, terms(2), 5, article_id=1),
        make_comment_version(13, terms(4), article_id=1),
    ]
    feed += [
        make_comment_version(20, terms(9)),
        make_comment_version(21, terms(2), article_id=2),
    ]
    assert_same_rows(
        run(scoring.article_review_queue, incoming_comments=feed * 2),
        [
            (1, 1, 13, sigmoid(2), 12),
            *((1, id, id, sigmoid(1), 12) for id in range(2, 11)),
        ],
    )


def test_stored_model_metrics_use_latest_annotation_per_comment(run):
    files = [
        make_comment_file(
            2,
            csv_content(
                [
                    make_comment("1", "0.1", terms(3)),
                    *[make_comment("2", "0.9", terms(1))] * 3,
                ]
            ),
            minutes=0,
        ),
        make_comment_file(
            1,
            csv_content(
                [make_comment("1", "0.9", terms(3)), make_comment("3", "0.1", terms(1))]
            ),
            minutes=1,
        ),
    ]
    assert_same_rows(
        run(scoring.stored_model_metrics, comment_files=files).filter(
            "model = 'lr_target'"
        ),
        [("lr_target", 3, 2 / 3, 5 / 6, 2 / 3, 2 / 3, 2 / 3, 2 / 3)],
    )


def test_error_rates_and_bias_auc_by_identity(run):
    raw_comments = [
        make_comment("1", "0.9", terms(4), hindu="0.5", male="1"),
        make_comment("2", "0.1", terms(4), hindu="1"),
        make_comment("3", "0.1", terms(3), hindu="1"),
        make_comment("4", "0.9", terms(2), hindu="0.49"),
        make_comment("5", "0.1", terms(1), hindu="NaN"),
        make_comment("6", "0.1", terms(9)),
        make_comment("7", "n/a", terms(1), hindu="1"),
    ]
    assert_same_rows(
        run(scoring.identity_error_rates, raw_comments=raw_comments),
        [
            ("all", 2, 4, 1, 3, 0.5, 0.75),
            ("rated", 2, 3, 1, 2, 0.5, 2 / 3),
            ("hindu", 1, 2, 0, 2, 0.0, 1.0),
            ("male", 1, 0, 0, 0, 0.0, None),
        ],
    )
    auc_rows = to_sorted_tuples(
        run(scoring.identity_bias_auc, raw_comments=raw_comments)
    )
    mentioned_rows = [row for row in auc_rows if row[1:] != (0, 0, None, None, None)]
    assert len(auc_rows) == 24 and mentioned_rows == [
        ("hindu", 1, 2, 0.75, 0.0, 1.0),
        ("male", 1, 0, None, None, 2.5 / 3),
    ]


def test_feature_drift_by_utc_day(run):
    minutes_per_day = 24 * 60
    feed = [
        make_comment_version(1, "Vlor the", 0),
        make_comment_version(2, "vlor", minutes_per_day - 0.01),
        make_comment_version(3, "zam zam", minutes_per_day),
    ]
    feed += [
        make_comment_version(4, "vlor zam", 2 * minutes_per_day),
        make_comment_version(5, "the", 3 * minutes_per_day),
        make_comment_version(6, None, 4 * minutes_per_day),
    ]
    assert_same_rows(
        run(
            scoring.feed_feature_drift,
            incoming_comments=feed,
            raw_comments=[make_comment(comment_text="vlor")],
        ),
        [
            (date(2025, 4, 1), 2, 2, 0, 0, 0.0),
            (date(2025, 4, 2), 1, 2, 2, 1, 1.0),
            (date(2025, 4, 3), 1, 2, 1, 1, 1.5 - 0.75 * math.log2(3)),
            (date(2025, 4, 4), 1, 0, 0, 0, None),
        ],
    )


def test_stream_label_files_keeps_duplicate_rows_and_redelivered_files(run):
    content = csv_content(
        [
            *[make_comment("1", "0.5", "a,\nb", insult="0.1")] * 2,
            make_comment("x", "0.5"),
        ]
    )
    files = [
        make_comment_file(1, content),
        make_comment_file(2, content),
        make_comment_file(3, ""),
    ]
    assert to_sorted_tuples(run(backfill.stream_label_files, comment_files=files)) == [
        (file_id, "1", 1, "a,\nb", "insult", "white") for file_id in (1, 1, 2, 2)
    ]


def test_streams_emit_per_version_and_latest_scores(run):
    feed = [
        make_comment_version(1, terms(1), 9),
        make_comment_version(1, terms(3), 0),
        make_comment_version(2, terms(2), 5),
        make_comment_version(2, terms(1), 5),
    ]
    feed += [feed[0], make_comment_version(2, None, 99)]
    assert_same_rows(
        run(backfill.stream_score_comments, incoming_comments=feed),
        [
            (1, timestamp_at(9), 0, sigmoid(-1), "threat", "white"),
            (1, timestamp_at(0), 1, sigmoid(1), "insult", "white"),
            (2, timestamp_at(5), 0, 0.5, "insult", "white"),
            (2, timestamp_at(5), 0, sigmoid(-1), "threat", "white"),
        ],
    )
    assert_same_rows(
        run(backfill.stream_latest_scores, incoming_comments=feed),
        [
            (1, timestamp_at(9), sigmoid(-1), 0, True),
            (2, timestamp_at(5), 0.5, 0, False),
        ],
    )


def test_stream_hourly_flag_rate_at_window_boundaries(run):
    timings = [(3, 0, 60), (1, 59.999, 120), (1, 60, 9000)]
    feed = [
        make_comment_version(
            1,
            terms(n_terms),
            received,
            publication_id=7,
            created_date=timestamp_at(created),
        )
        for n_terms, created, received in timings
    ]
    feed += [
        make_comment_version(2, terms(3), created_date=timestamp_at(0)),
        make_comment_version(3, terms(3), publication_id=7),
    ]
    assert_same_rows(
        run(backfill.stream_hourly_flag_rate, incoming_comments=feed),
        [(7, timestamp_at(0), 2, 1, 0.5, 1), (7, timestamp_at(60), 1, 0, 0.0, 1)],
    )

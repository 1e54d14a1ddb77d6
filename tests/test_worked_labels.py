"""Tests for labelling, splitting and text jobs on a small synthetic dataset, with hand-computed expected rows."""

import hashlib
import math

import pytest
from pyspark.ml.feature import HashingTF

from tests.support import assert_same_rows, make_comment, to_sorted_tuples
from tonesieve.plans import labelling, splitting, text

RAW_COMMENTS = [
    make_comment(
        "1",
        "0.5",
        "The vlor  Vlor",
        insult="0.5",
        obscene="5e-1",
        hindu="0.1",
        article_id="a",
    ),
    make_comment(
        "1",
        "0.5",
        "The vlor  Vlor",
        insult="0.5",
        obscene="5e-1",
        hindu="0.1",
        article_id="a",
    ),
    make_comment(
        "2",
        "n/a",
        "zam vlor",
        threat="NaN",
        insult="7.",
        female=" .25\t",
        hindu="0.25",
        article_id="a",
    ),
    make_comment("3", "0.49999", "zam, the", insult="0,7", threat="-1", article_id="b"),
    make_comment("4", "0", " "),
    make_comment("x5", "0.9", "bad id"),
    make_comment("6", None, "no target"),
    make_comment("7", "0.9", None),
]


@pytest.fixture(scope="module")
def run(spark, make_tables):
    tables = make_tables(raw_comments=RAW_COMMENTS)
    return lambda job: job(spark, tables)


def test_casts_scores_to_numeric(run):
    assert_same_rows(
        run(labelling.cast_scores).select("id", "target", "insult", "threat", "female"),
        [
            *[("1", 0.5, 0.5, 0.0, 0.0)] * 2,
            ("2", None, 7.0, math.nan, 0.25),
            ("3", 0.49999, None, -1.0, 0.0),
            ("4", 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_control_characters_and_special_literals_cast_to_null(spark, make_tables):
    comments = [
        make_comment(target=target)
        for target in ("\x010.7", "0.2\x00", "1d", "inf", "0x1p0", "")
    ]
    assert (
        to_sorted_tuples(
            labelling.cast_scores(spark, make_tables(raw_comments=comments)).select(
                "target"
            )
        )
        == [(None,)] * 6
    )


def test_score_profile_counts_each_value_once(run):
    assert_same_rows(
        run(labelling.score_column_profile).filter(
            "column_name IN ('target', 'insult', 'threat')"
        ),
        [
            ("target", 0, 1, 0, 0, 1, 3, 1.49999 / 4),
            ("insult", 1, 1, 0, 1, 0, 2, 0.5),
            ("threat", 3, 0, 1, 1, 0, 0, None),
        ],
    )


def test_unpivots_scores_to_one_row_per_candidate(run):
    candidates_df = run(labelling.scores_long)
    assert candidates_df.count() == 100
    scores = dict(
        to_sorted_tuples(
            candidates_df.filter("id = '3' AND label_kind = 'type'").select(
                "candidate", "score"
            )
        )
    )
    zero_scores = dict.fromkeys(
        ["NotApplicable", "identity_attack", "obscene", "severe_toxicity"], 0.0
    )
    assert scores == zero_scores | {"insult": None, "threat": -1.0}


def test_argmax_labels_and_tie_counts(run):
    assert_same_rows(
        run(labelling.argmax_type_label).distinct(),
        [
            ("1", "obscene", 0.5, 2),
            ("2", "threat", math.nan, 1),
            ("3", "severe_toxicity", 0.0, 4),
            ("4", "threat", 0.0, 6),
        ],
    )
    assert_same_rows(
        run(labelling.argmax_topic_label).filter("id < '4'").distinct(),
        [
            ("1", "white", 0.0, 14, True),
            ("2", "female", 0.25, 1, False),
            ("3", "white", 0.0, 14, False),
        ],
    )


def test_counts_label_changes_under_strict_rules(run):
    assert to_sorted_tuples(run(labelling.label_rule_changes)) == [
        ("target", "0", "0", 2),
        ("target", "1", "1", 2),
        ("target", "1", "dropped", 1),
        ("topic", "female", "dropped", 1),
        ("topic", "white", "NotApplicable", 4),
        ("type", "obscene", "obscene", 2),
        ("type", "severe_toxicity", "NotApplicable", 1),
        ("type", "threat", "NotApplicable", 1),
        ("type", "threat", "dropped", 1),
    ]


def test_classes_are_ranked_by_frequency_then_name(run):
    assert to_sorted_tuples(run(labelling.label_distribution)) == [
        ("target", "0", 2, 0.4, 1),
        ("target", "1", 3, 0.6, 0),
        ("topic", "female", 1, 0.2, 1),
        ("topic", "white", 4, 0.8, 0),
        ("type", "obscene", 2, 0.4, 0),
        ("type", "severe_toxicity", 1, 0.2, 2),
        ("type", "threat", 2, 0.4, 1),
    ]


def test_type_topic_crosstab(run):
    crosstab_df = run(labelling.type_topic_crosstab)
    assert (
        crosstab_df.filter("n_rows = 0 AND n_toxic = 0 AND toxic_share IS NULL").count()
        == 80
    )
    assert to_sorted_tuples(crosstab_df.filter("n_rows > 0")) == [
        ("obscene", "white", 2, 2, 1.0),
        ("severe_toxicity", "white", 1, 0, 0.0),
        ("threat", "female", 1, 1, 1.0),
        ("threat", "white", 1, 0, 0.0),
    ]


def test_article_label_summary(run):
    assert to_sorted_tuples(run(labelling.article_label_summary)) == [
        ("a", 3, 2, 3, 1.0, "obscene", "white"),
        ("b", 1, 1, 0, 0.0, None, None),
    ]


def test_stable_split_and_class_balance_match_md5_reference(spark, make_tables):
    def hash_id(salt: str, id: int) -> int:
        return int(hashlib.md5(f"{salt}:{id}".encode()).hexdigest()[:8], 16)

    expected = []
    for id in range(600):
        target = int(id == 0 or id % 7 == 0)
        split = "train" if hash_id("split", id) % 100 < 80 else "test"
        subset = (
            "unused" if not target and hash_id("balance", id) % 100 >= 50 else split
        )
        expected.append(
            (
                str(id),
                target,
                subset,
                hash_id("fold", id) % 3 if subset == "train" else None,
            )
        )
    tables = make_tables(
        raw_comments=[make_comment(id, str(target)) for id, target, _, _ in expected]
    )
    assert_same_rows(splitting.stable_split(spark, tables), expected)

    toxic_subsets = [subset for _, target, subset, _ in expected if target]
    n_used = sum(subset != "unused" for _, _, subset, _ in expected)
    assert_same_rows(
        splitting.split_class_balance(spark, tables).filter("label = '1'"),
        [
            (
                "target",
                "1",
                86,
                toxic_subsets.count("train"),
                toxic_subsets.count("test"),
                86 / 600,
                86 / n_used,
                3,
            )
        ],
    )


def test_token_table_has_one_row_per_token(run):
    duplicated_rows = [
        ("1", 0, "the", True),
        ("1", 1, "vlor", False),
        ("1", 2, "", False),
        ("1", 3, "vlor", False),
    ]
    other_rows = [
        ("2", 0, "zam", False),
        ("2", 1, "vlor", False),
        ("3", 0, "zam,", False),
        ("3", 1, "the", True),
    ]
    assert_same_rows(run(text.token_table), duplicated_rows * 2 + other_rows)


def test_vocabulary_counts(run):
    counts = to_sorted_tuples(run(text.vocabulary_counts))
    assert counts == [
        ("", 2, 2, 2),
        ("vlor", 5, 3, 3),
        ("zam", 1, 1, 1),
        ("zam,", 1, 1, 0),
    ]


def test_top_terms_per_class(run):
    assert to_sorted_tuples(
        run(text.top_terms_per_class).filter("label_kind != 'type'").drop("label_kind")
    ) == [
        ("0", 1, "zam,", 1, 0),
        ("1", 1, "vlor", 3, 0),
        ("1", 2, "zam", 1, 0),
        ("female", 1, "zam", 1, 0),
        ("female", 2, "vlor", 1, 2),
        ("white", 1, "zam,", 1, 0),
        ("white", 2, "vlor", 2, 1),
    ]


def test_hash_collision_profile(spark, make_tables):
    get_bucket = HashingTF(numFeatures=10).indexOf
    first, second, third = sorted(
        term for term in map("w{}".format, range(100)) if get_bucket(term) == 3
    )[:3]
    tables = make_tables(
        raw_comments=[
            make_comment(comment_text=f"{third} {second} {first} {third} {second}")
        ]
    )
    assert_same_rows(
        text.hash_collision_profile(spark, tables)
        .filter("num_features = 10")
        .drop("num_features"),
        (
            (3, 3, 5, second, 2) if bucket == 3 else (bucket, 0, 0, None, 0)
            for bucket in range(10)
        ),
    )

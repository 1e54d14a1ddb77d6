"""Tests that approximate jobs stay within their documented error bounds."""

import random

import numpy as np
import pytest

from tests.support import make_comment, run_sql, to_sorted_tuples
from tonesieve.plans import labelling, labelling_sql, text, text_sql
from tonesieve.schema import SCORE_COLUMNS


@pytest.fixture(scope="module")
def varied_tables(make_tables) -> str:
    """Create synthetic comments whose term and score cardinality far exceeds the capacity of any sketch."""
    rng = random.Random(8)

    def generate_text() -> str:
        rare_terms = [f"r{rng.randrange(10**9)}" for _ in range(8)]
        return " ".join(
            rare_terms + [f"c{int(rng.expovariate(0.02))}" for _ in range(4)]
        )

    return make_tables(
        raw_comments=[
            make_comment("1", str(rng.random()), generate_text()) for _ in range(40_000)
        ]
    )


@pytest.fixture(params=["varied_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_vocabulary_sizes_are_within_five_percent(spark, tables):
    estimated = to_sorted_tuples(text.approx_vocabulary_size(spark, tables))
    exact = to_sorted_tuples(run_sql(text_sql.EXACT_VOCABULARY_SIZES, tables))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_reports_all_frequent_terms_and_no_rare_terms(spark, tables):
    estimated = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(text.approx_frequent_terms(spark, tables))
    }
    eligible_terms_sql = f"SELECT * FROM ({text_sql.EXACT_TERM_FREQUENCIES}) WHERE n_occurrences >= 0.001 * n_total"
    exact = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(run_sql(eligible_terms_sql, tables))
    }
    frequent_keys = {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    }
    assert frequent_keys <= estimated.keys() <= exact.keys()
    for key, (estimate, total) in estimated.items():
        assert (pytest.approx(estimate, abs=0.0005 * total), total) == exact[key]


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    scores = run_sql(labelling_sql.NUMERIC_SCORES, tables).to_pandas()
    positive_scores = {
        name: scores[name][(scores[name] > 0) & (scores[name] <= 1)]
        for name in SCORE_COLUMNS
    }
    rows = labelling.approx_score_quantiles(spark, tables).collect()
    assert len(rows) == 6 * sum(len(values) > 0 for values in positive_scores.values())
    for name, percentile, n_values, score in rows:
        values, tolerance = positive_scores[name].to_numpy(), 0.005 + 1 / n_values
        assert n_values == len(values) and score in values
        assert (
            np.mean(values < score) - tolerance
            <= percentile / 100
            <= np.mean(values <= score) + tolerance
        )

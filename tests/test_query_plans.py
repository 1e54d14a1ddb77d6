"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest
from tonesieve.plans import evaluation, labelling, scoring, splitting, text

MAP_ONLY_JOBS = [
    labelling.clean_rows,
    labelling.cast_scores,
    labelling.preprocess_labels,
    labelling.argmax_type_label,
    labelling.argmax_topic_label,
    labelling.scores_long,
    splitting.balance_classes,
    splitting.train_test_split,
    splitting.kfold_assign,
    splitting.stable_split,
    splitting.index_labels,
    text.tokenize,
    text.token_table,
    text.remove_stopwords,
    text.hashed_term_counts,
    scoring.linear_score,
    scoring.multinomial_score,
    scoring.forest_score,
]

TOP_N_JOBS = [
    text.top_terms_per_class,
    scoring.influential_terms,
    scoring.article_review_queue,
]

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture
def explain(capsys):
    """Return a function that captures a DataFrame's query plan as a string."""

    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@parametrize_jobs(MAP_ONLY_JOBS)
def test_map_only_jobs_scan_once_without_shuffle(spark, sample_tables, explain, job):
    df = job(spark, sample_tables)
    plan = explain(df)
    assert (
        plan.count("FileScan") == 1
        and "Exchange" not in plan
        and "BatchEvalPython" not in plan
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@parametrize_jobs(TOP_N_JOBS)
def test_top_n_jobs_use_partial_window_group_limit(spark, sample_tables, explain, job):
    plan = explain(job(spark, sample_tables))
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == plan.count("Window [")
        > 0
    )


def test_review_queue_scores_each_comment_once(spark, small_tables, explain):
    queue_df = scoring.article_review_queue(spark, small_tables)
    assert queue_df.collect()
    final_plan = explain(queue_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


@parametrize_jobs(
    [
        evaluation.confusion_matrix,
        evaluation.metrics_report,
        evaluation.select_best_setting,
    ]
)
def test_metrics_shuffle_only_to_count_and_group_confusion_cells(
    spark, sample_tables, explain, job
):
    assert explain(job(spark, sample_tables)).count("Exchange") == 2


def test_text_is_tokenised_once_for_all_vector_sizes(spark, sample_tables, explain):
    assert explain(text.hashed_term_counts(spark, sample_tables)).count("split(") == 1


def test_cleaning_filters_are_pushed_down_and_unused_columns_pruned(
    spark, sample_tables, explain
):
    plan = explain(splitting.kfold_assign(spark, sample_tables), "formatted")
    assert "ReadSchema: struct<id:string,target:string,comment_text:string>" in plan
    [pushed_filters] = re.findall("PushedFilters: .*", plan)
    assert all(
        expr in pushed_filters
        for expr in ("IsNotNull(comment_text)", "IsNotNull(target)", "LessThan(id,:)")
    )

"""DuckDB reference queries for the evaluation jobs."""

_IS_VALID_PAIR = "NOT isnan(label) AND NOT isnan(prediction)"


def metrics_ctes(
    keys: str, source: str = "holdout_pairs", condition: str = _IS_VALID_PAIR
) -> str:
    """Build CTEs for valid predictions (``pairs``) and their metrics by ``keys`` (``per_class``, ``summary``)."""
    return f"""
pairs AS (SELECT * FROM {source} WHERE {condition}),
per_class AS (
    SELECT *, coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0)
        AS class_f1
    FROM (
        SELECT {keys}, class_index, coalesce(actual, 0) AS n_actual, coalesce(predicted, 0) AS n_predicted,
            coalesce(hits, 0) AS n_right, coalesce(hits / predicted, 0) AS class_precision,
            coalesce(hits / actual, 0) AS class_recall
        FROM (
            SELECT {keys}, label AS class_index, count(*) AS actual,
                count(*) FILTER (label = prediction) AS hits
            FROM pairs GROUP BY ALL
        )
        FULL JOIN (SELECT {keys}, prediction AS class_index, count(*) AS predicted FROM pairs GROUP BY ALL)
        USING ({keys}, class_index)
    )
),
summary AS (
    SELECT {keys}, sum(n_actual)::BIGINT AS n_pairs, sum(n_right) / sum(n_actual) AS accuracy,
        sum(n_actual * class_precision) / sum(n_actual) AS weighted_precision,
        sum(n_actual * class_recall) / sum(n_actual) AS weighted_recall,
        sum(n_actual * class_f1) / sum(n_actual) AS weighted_f1,
        avg(class_f1) FILTER (n_actual > 0) AS macro_f1,
        first(class_index ORDER BY n_actual DESC, class_index) AS majority_label,
        max(n_actual) / sum(n_actual) AS majority_share
    FROM per_class GROUP BY ALL
)"""


MODEL_METRICS = metrics_ctes("run_id, model")

_MATRIX_CTES = f"""{MODEL_METRICS},
matrix AS (
    SELECT run_id, model, label, prediction, count(comment_id) AS n_pairs
    FROM (SELECT DISTINCT run_id, model, label FROM pairs)
    JOIN (SELECT DISTINCT run_id, model, label AS prediction FROM pairs) USING (run_id, model)
    LEFT JOIN pairs USING (run_id, model, label, prediction)
    GROUP BY ALL
)"""

_SCORED_PAIRS_CTE = """
rated AS (
    SELECT * FROM holdout_pairs
    WHERE model IN ('lr_target', 'rf_target') AND label IN (0, 1) AND NOT isnan(probability)
)"""

CONFUSION_MATRIX = f"WITH {_MATRIX_CTES} SELECT * FROM matrix"

HEADLINE_METRICS = f"""
WITH {MODEL_METRICS}
SELECT run_id, model, metric, value FROM summary
UNPIVOT (value FOR metric IN (accuracy, weighted_precision, weighted_recall, weighted_f1))
"""

CLASS_METRICS = f"WITH {MODEL_METRICS} SELECT * FROM per_class"

MAJORITY_BASELINE = f"""
WITH {MODEL_METRICS}
SELECT run_id, model, majority_label, majority_share, accuracy,
    count(*) FILTER (label = prediction) - count(*) FILTER (label = majority_label) AS extra_right,
    avg((label = prediction)::INTEGER) FILTER (label <> majority_label) AS minority_recall,
    macro_f1, min(prediction) = max(prediction) AS one_class_only
FROM summary JOIN pairs USING (run_id, model) GROUP BY ALL
"""

PUBLICATION_METRICS = f"""
WITH placed AS (SELECT * FROM holdout_pairs WHERE publication_id IS NOT NULL),
{metrics_ctes("run_id, model, publication_id", "placed")}
SELECT run_id, model, publication_id, n_pairs, accuracy, weighted_precision, weighted_f1, majority_share
FROM summary
"""

FAMILY_COMPARISON = f"""
WITH {MODEL_METRICS},
verdicts AS (
    SELECT run_id, model[:2] AS family, model[4:] AS label_kind, comment_id,
        bool_and(label = prediction) AS ok
    FROM pairs WHERE regexp_full_match(model, '(lr|rf)_(target|type|topic)') GROUP BY ALL
)
SELECT run_id, label_kind, count(*) AS n_shared,
    count(*) FILTER (lr.ok AND rf.ok) AS both_right,
    count(*) FILTER (lr.ok AND NOT rf.ok) AS only_lr_right,
    count(*) FILTER (rf.ok AND NOT lr.ok) AS only_rf_right,
    count(*) FILTER (NOT (lr.ok OR rf.ok)) AS both_wrong
FROM verdicts lr JOIN verdicts rf USING (run_id, label_kind, comment_id)
WHERE lr.family = 'lr' AND rf.family = 'rf' GROUP BY run_id, label_kind
"""

CUTOFF_SWEEP = f"""
WITH {_SCORED_PAIRS_CTE}
SELECT run_id, model, cutoff_percent,
    count(*) FILTER (flagged AND label = 1) AS true_positives,
    count(*) FILTER (flagged AND label = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND label = 1) AS false_negatives,
    count(*) FILTER (NOT flagged AND label = 0) AS true_negatives,
    coalesce(avg(label) FILTER (flagged), 0) AS toxic_precision,
    coalesce(avg(flagged::INTEGER) FILTER (label = 1), 0) AS toxic_recall
FROM (
    SELECT *, probability > cutoff_percent::DOUBLE / 100 AS flagged
    FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS cutoff_percent FROM rated)
)
GROUP BY run_id, model, cutoff_percent
"""

CALIBRATION_BANDS = f"""
WITH {_SCORED_PAIRS_CTE}
SELECT run_id, model,
    (10 * len([edge FOR edge IN range(1, 10) IF probability > edge::DOUBLE / 10]))::INTEGER AS above_percent,
    count(*) AS n_rows, avg(probability) AS mean_probability, avg(label) AS toxic_share
FROM rated GROUP BY ALL
"""

RANKING_METRICS = f"""
WITH {_SCORED_PAIRS_CTE},
ranked AS (
    SELECT run_id, model, label,
        sum(1 - label) OVER (PARTITION BY run_id, model ORDER BY probability) AS others_up_to,
        sum(1 - label) OVER (PARTITION BY run_id, model, probability) AS others_tied,
        avg(label) OVER (PARTITION BY run_id, model ORDER BY probability DESC) AS precision_here
    FROM rated
)
SELECT run_id, model, count(*) FILTER (label = 1) AS n_toxic, count(*) FILTER (label = 0) AS n_other,
    avg(others_up_to - others_tied / 2) FILTER (label = 1) / nullif(n_other, 0) AS roc_area,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY run_id, model
"""

BEST_SETTINGS = f"""
WITH logged AS (SELECT * REPLACE (coalesce(reg_param, 0) AS reg_param) FROM fold_pairs),
{metrics_ctes("run_id, model, num_features, reg_param, fold", "logged")}
SELECT *, row_number() OVER (
    PARTITION BY run_id, model ORDER BY n_folds DESC, round(mean_f1, 9) DESC, num_features, reg_param DESC
) = 1 AS chosen
FROM (
    SELECT run_id, model, num_features, reg_param, count(*)::INTEGER AS n_folds, avg(weighted_f1) AS mean_f1
    FROM summary GROUP BY ALL
)
"""

REPORT_LINES = f"""
WITH {_MATRIX_CTES},
titles(model, place, title) AS (VALUES
    ('lr_target', 1, 'LR Model 1'), ('lr_type', 2, 'LR Model 2'), ('lr_topic', 3, 'LR Model 3'),
    ('rf_target', 4, 'RF Model 1'), ('rf_type', 5, 'RF Model 2'), ('rf_topic', 6, 'RF Model 3')
),
parts AS (
    SELECT run_id, model, 1 AS part, label,
        string_agg(rpad(entry, width, ' '), '' ORDER BY prediction) AS line, NULL::DOUBLE AS value
    FROM (
        SELECT *, n_pairs || '.0' AS entry,
            (max(len(n_pairs || '.0')) OVER (PARTITION BY run_id, model, prediction) + 2)::INTEGER AS width
        FROM matrix
    ) GROUP BY run_id, model, label
    UNION ALL
    SELECT run_id, model, unnest([0, 2, 3, 4, 5, 6, 7, 8, 9, 10]), NULL,
        unnest([
            'Confusion Matrix for %: ', 'Accuracy for %: ', NULL, 'Precision for %: ', NULL,
            'Recall for %: ', NULL, 'F1Score for %: ', NULL, ''
        ]),
        unnest([
            NULL, NULL, accuracy, NULL, weighted_precision, NULL, weighted_recall, NULL, weighted_f1, NULL
        ])
    FROM summary
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY place, part, label))::INTEGER AS line_no,
    replace(line, '%', title) AS line, value
FROM parts JOIN titles USING (model)
"""

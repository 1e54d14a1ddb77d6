"""DuckDB reference queries for the labelling jobs."""

from tonesieve.plans.inputs_sql import (
    IS_USABLE,
    LABELLED_ARCHIVE,
    candidates_expr,
    number,
    unpivot_labels_subquery,
    score_expr,
    top_candidate_expr,
)
from tonesieve.schema import (
    COMMENT_COLUMNS,
    OTHER_IDENTITY_SCORES,
    SCORE_COLUMNS,
    TOPIC,
    TYPE,
)

CLEANED_ROWS = f"""
SELECT {", ".join(f"coalesce({name}, '0.0') AS {name}" for name in COMMENT_COLUMNS)}
FROM (SELECT * FROM raw_comments WHERE {IS_USABLE})
"""

REJECTED_ROWS = f"""
SELECT id, target, comment_text,
    CASE WHEN comment_text IS NULL THEN 'null_text' WHEN target IS NULL THEN 'null_target' ELSE 'bad_id' END
    AS reason
FROM raw_comments WHERE ({IS_USABLE}) IS NOT TRUE
"""

NUMERIC_SCORES = f"""
SELECT id, {", ".join(f"{score_expr(name)} AS {name}" for name in SCORE_COLUMNS)}
FROM (SELECT * FROM raw_comments WHERE {IS_USABLE})
"""

SCORE_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name,
    count(*) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER (cell IS NOT NULL AND x IS NULL) AS n_not_number,
    count(*) FILTER (isnan(x)) AS n_nan,
    count(*) FILTER (NOT isnan(x) AND (x < 0 OR x > 1)) AS n_out_of_range,
    count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (x > 0 AND x <= 1) AS n_positive,
    avg(x) FILTER (x BETWEEN 0 AND 1) AS mean_score
FROM (SELECT {name} AS cell, {number(name)} AS x FROM raw_comments WHERE {IS_USABLE})
""" for name in SCORE_COLUMNS)

STANDARD_LABELS = f"""
WITH {LABELLED_ARCHIVE} SELECT id, target, comment_text, toxicity_type, toxicity_topic FROM labelled
"""

STRICT_LABELS = f"""
WITH {LABELLED_ARCHIVE}
SELECT id, target, comment_text, strict_type AS toxicity_type, strict_topic AS toxicity_topic
FROM labelled WHERE readable
"""

TOP_SCORING_TYPE = f"""
WITH {LABELLED_ARCHIVE}
SELECT id, toxicity_type, top_score, len([c FOR c IN types IF c.score = top_score])::INTEGER AS n_tied
FROM (SELECT *, {top_candidate_expr("types")}.score AS top_score FROM labelled)
"""

TOP_SCORING_TOPIC = f"""
WITH {LABELLED_ARCHIVE}
SELECT id, toxicity_topic, top_score, len([c FOR c IN topics IF c.score = top_score])::INTEGER AS n_tied,
    {top_candidate_expr(candidates_expr(OTHER_IDENTITY_SCORES))}.score > top_score AS outscored
FROM (SELECT *, {top_candidate_expr("topics")}.score AS top_score FROM labelled)
"""

LABEL_CANDIDATES = f"""
WITH {LABELLED_ARCHIVE}
SELECT id, label_kind, c.name AS candidate, c.score AS score FROM (
    SELECT id, 'type' AS label_kind, unnest(types) AS c FROM labelled
    UNION ALL SELECT id, 'topic', unnest(topics) FROM labelled
)
"""

RULE_CHANGES = f"""
WITH {LABELLED_ARCHIVE}
SELECT label_kind, label, CASE
    WHEN NOT readable THEN 'dropped'
    WHEN label_kind = 'type' THEN strict_type
    WHEN label_kind = 'topic' THEN strict_topic
    ELSE label
END AS strict_label, count(*) AS n_rows
FROM {unpivot_labels_subquery("labelled")} GROUP BY ALL
"""

CLASS_DISTRIBUTION = f"""
WITH {LABELLED_ARCHIVE}
SELECT label_kind, label, count(*) AS n_rows, count(*) / (SELECT count(*) FROM labelled) AS share,
    (row_number() OVER (PARTITION BY label_kind ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_index
FROM {unpivot_labels_subquery("labelled")} GROUP BY label_kind, label
"""

TYPE_BY_TOPIC = f"""
WITH {LABELLED_ARCHIVE},
grid AS (
    SELECT toxicity_type, unnest({list(TOPIC.classes)}) AS toxicity_topic
    FROM (SELECT unnest({list(TYPE.classes)}) AS toxicity_type)
)
SELECT toxicity_type, toxicity_topic, count(target) AS n_rows, count(*) FILTER (target = 1) AS n_toxic,
    avg(target) AS toxic_share
FROM grid LEFT JOIN labelled USING (toxicity_type, toxicity_topic) GROUP BY ALL
"""

ARTICLE_SUMMARY = f"""
WITH {LABELLED_ARCHIVE},
main AS (
    SELECT article_id, label_kind, label FROM {unpivot_labels_subquery("labelled")} WHERE target = 1
    GROUP BY article_id, label_kind, label
    QUALIFY row_number() OVER (PARTITION BY article_id, label_kind ORDER BY count(*) DESC, label) = 1
)
SELECT * FROM (
    SELECT article_id, count(*) AS n_rows, count(DISTINCT id) AS n_comments,
        count(*) FILTER (target = 1) AS n_toxic, avg(target) AS toxic_share
    FROM labelled WHERE article_id IS NOT NULL GROUP BY article_id
)
LEFT JOIN (SELECT article_id, label AS main_type FROM main WHERE label_kind = 'type') USING (article_id)
LEFT JOIN (SELECT article_id, label AS main_topic FROM main WHERE label_kind = 'topic') USING (article_id)
"""

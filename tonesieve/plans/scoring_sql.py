"""DuckDB reference queries for the scoring jobs."""

from tonesieve.plans.evaluation_sql import metrics_ctes
from tonesieve.plans.inputs_sql import (
    IS_USABLE,
    LABELLED_ARCHIVE,
    LABELLED_DELIVERIES,
    TERM_HASHES,
    bucket,
    bucket_counts_cte,
    number,
    unpivot_labels_subquery,
    terms,
)
from tonesieve.schema import IDENTITY_SCORES


def scoring_ctes(source: str) -> str:
    """Build CTEs that score the comments in ``source`` with every stored model. Requires ``WITH RECURSIVE``.

    ``toxicity`` contains each comment with its margin, probability and 0/1 prediction. ``likeliest`` contains
    the predicted class and its probability for each comment and model.
    """
    return f"""
{terms(source)}, {bucket_counts_cte("SELECT num_features FROM stored_models")},
model_classes AS (
    SELECT model, family, label_kind, num_features, generate_subscripts(classes, 1) - 1 AS class_index,
        unnest(classes) AS label, unnest(intercepts) AS intercept
    FROM stored_models
),
tasks AS (SELECT row_no, unnest((SELECT list(model) FROM stored_models)) AS model FROM texts),
model_counts AS MATERIALIZED (
    SELECT row_no, model, bucket, n FROM bucket_counts JOIN stored_models USING (num_features)
),
margins AS (
    SELECT row_no, model, class_index, intercept + coalesce(weighted, 0) AS margin
    FROM tasks JOIN model_classes USING (model)
    LEFT JOIN (
        SELECT row_no, model, class_index, sum(n * weight) AS weighted
        FROM model_counts JOIN linear_weights USING (model, bucket) GROUP BY ALL
    ) USING (row_no, model, class_index)
    WHERE family = 'lr'
),
toxicity AS (
    SELECT texts.*, margin, 1 / (1 + exp(least(-margin, 700))) AS probability,
        (margin > 0)::INTEGER AS prediction
    FROM texts JOIN margins USING (row_no) WHERE model = 'lr_target' AND class_index = 1
),
walk AS (
    SELECT row_no, model, tree, node FROM tasks JOIN forest_nodes USING (model) WHERE node = 0
    UNION ALL
    SELECT row_no, model, tree, CASE WHEN coalesce(n, 0) <= threshold THEN left_node ELSE right_node END
    FROM walk JOIN forest_nodes USING (model, tree, node) LEFT JOIN model_counts USING (row_no, model, bucket)
    WHERE left_node <> -1
),
chances AS (
    SELECT row_no, model, class_index, margin AS strength,
        power / sum(power) OVER (PARTITION BY row_no, model) AS probability
    FROM (SELECT *, exp(margin - max(margin) OVER (PARTITION BY row_no, model)) AS power FROM margins)
    UNION ALL
    SELECT row_no, model, class_index, sum(share), avg(share) FROM (
        SELECT row_no, model, generate_subscripts(class_shares, 1) - 1 AS class_index,
            unnest(class_shares) AS share
        FROM walk JOIN forest_nodes USING (model, tree, node) WHERE left_node = -1
    ) GROUP BY row_no, model, class_index
),
likeliest AS (
    SELECT row_no, model, family, label_kind, label AS prediction, probability
    FROM chances JOIN model_classes USING (model, class_index)
    QUALIFY row_number() OVER (PARTITION BY row_no, model ORDER BY strength DESC, class_index) = 1
)"""


SCORED_COMMENTS = f"RECURSIVE {scoring_ctes('incoming_comments')}"

TOXICITY_SCORES = f"""
WITH {SCORED_COMMENTS}
SELECT id, received_at, margin, probability, prediction FROM toxicity
"""

_PREDICTIONS = f"""
WITH {SCORED_COMMENTS}
SELECT id, received_at, model, prediction, probability FROM texts JOIN likeliest USING (row_no)
"""

MULTINOMIAL_PREDICTIONS = f"{_PREDICTIONS} WHERE model IN ('lr_type', 'lr_topic')"

FOREST_PREDICTIONS = f"{_PREDICTIONS} WHERE family = 'rf'"

FAMILY_AGREEMENT = f"""
WITH {SCORED_COMMENTS}
SELECT label_kind, lr.prediction AS lr_prediction, rf.prediction AS rf_prediction, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM texts) AS share
FROM likeliest lr JOIN likeliest rf USING (row_no, label_kind)
WHERE lr.family = 'lr' AND rf.family = 'rf'
GROUP BY label_kind, lr.prediction, rf.prediction
"""

INFLUENTIAL_TERMS = f"""
WITH {SCORED_COMMENTS},
placed AS (
    SELECT model, term, n_occurrences, {bucket("num_features")} AS bucket FROM (
        SELECT *, unnest((SELECT list(model) FROM stored_models WHERE family = 'lr')) AS model
        FROM (SELECT term, count(*) AS n_occurrences FROM occurrences GROUP BY term)
        JOIN term_hashes USING (term)
    ) JOIN stored_models USING (model)
)
SELECT model, label,
    (row_number() OVER (PARTITION BY model, label ORDER BY n_occurrences * weight DESC, term))::INTEGER
        AS term_rank,
    term, n_occurrences, n_occurrences * weight AS contribution
FROM placed JOIN linear_weights USING (model, bucket) JOIN model_classes USING (model, class_index)
WHERE weight > 0
QUALIFY term_rank <= 20
"""

REVIEW_QUEUES = f"""
WITH {SCORED_COMMENTS},
latest AS (
    SELECT * FROM toxicity WHERE article_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id, id ORDER BY received_at DESC, margin DESC) = 1
)
SELECT article_id,
    (row_number() OVER (PARTITION BY article_id ORDER BY margin DESC, id))::INTEGER AS queue_rank,
    id, probability, count(*) OVER (PARTITION BY article_id) AS n_flagged
FROM latest WHERE margin > 0
QUALIFY queue_rank <= 10
"""

METRICS_ON_DELIVERIES = f"""
WITH RECURSIVE {LABELLED_DELIVERIES},
latest AS (
    SELECT labelled.* FROM labelled JOIN comment_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY (delivered_at, file_id, target, comment_text, toxicity_type, toxicity_topic) DESC
    ) = 1
),
{scoring_ctes("latest")},
judged AS (
    SELECT model, label, prediction FROM likeliest
    JOIN {unpivot_labels_subquery("(SELECT row_no, target, toxicity_type, toxicity_topic FROM texts)")}
    USING (row_no, label_kind)
),
{metrics_ctes("model", "judged", "true")}
SELECT model, n_pairs, accuracy, weighted_precision, weighted_recall, weighted_f1, macro_f1, majority_share
FROM summary
"""

_HAS_IDENTITY_SCORES = f"coalesce({', '.join(IDENTITY_SCORES)}) IS NOT NULL"

IDENTITY_ERROR_RATES = f"""
WITH RECURSIVE {LABELLED_ARCHIVE}, {scoring_ctes("labelled")}
SELECT identity, count(*) FILTER (target = 1) AS n_toxic, count(*) FILTER (target = 0) AS n_other,
    count(*) FILTER (target > prediction) AS false_negatives,
    count(*) FILTER (target < prediction) AS false_positives,
    avg(1 - prediction) FILTER (target = 1) AS false_negative_rate,
    avg(prediction) FILTER (target = 0) AS false_positive_rate
FROM (
    SELECT target, prediction, unnest({["all", "rated", *IDENTITY_SCORES]}) AS identity,
        unnest([1, ({_HAS_IDENTITY_SCORES})::INTEGER, {", ".join(map(number, IDENTITY_SCORES))}]) AS mention
    FROM toxicity WHERE readable
)
WHERE mention >= 0.5 AND NOT isnan(mention) GROUP BY identity
"""

IDENTITY_BIAS_AUCS = f"""
WITH RECURSIVE {LABELLED_ARCHIVE}, {scoring_ctes("labelled")},
mentions AS (
    SELECT target, margin, identity, coalesce(share >= 0.5 AND NOT isnan(share), false) AS mentioned
    FROM (
        SELECT target, round(margin, 10) AS margin, unnest({list(IDENTITY_SCORES)}) AS identity,
            unnest([{", ".join(map(number, IDENTITY_SCORES))}]) AS share
        FROM toxicity WHERE readable AND {_HAS_IDENTITY_SCORES}
    )
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY identity, area ORDER BY margin)
        + (count(*) OVER (PARTITION BY identity, area, margin) - 1) / 2 AS mid_rank
    FROM (SELECT *, unnest(['subgroup', 'bpsn', 'bnsp']) AS area FROM mentions)
    WHERE mentioned = CASE area WHEN 'subgroup' THEN true WHEN 'bpsn' THEN target = 0 ELSE target = 1 END
),
areas AS (
    SELECT identity, area, count(*) FILTER (target = 1) AS toxic, count(*) FILTER (target = 0) AS other,
        (sum(mid_rank * target) - toxic * (toxic + 1) / 2) / nullif(toxic * other, 0) AS auc
    FROM ranked GROUP BY identity, area
)
SELECT identity, coalesce(max(toxic) FILTER (area = 'subgroup'), 0) AS n_toxic,
    coalesce(max(other) FILTER (area = 'subgroup'), 0) AS n_other,
    max(auc) FILTER (area = 'subgroup') AS subgroup_auc,
    max(auc) FILTER (area = 'bpsn') AS bpsn_auc, max(auc) FILTER (area = 'bnsp') AS bnsp_auc
FROM (SELECT unnest({list(IDENTITY_SCORES)}) AS identity) LEFT JOIN areas USING (identity)
GROUP BY identity
"""

DAILY_DRIFT = f"""
WITH comments AS (
    SELECT comment_text, NULL::DATE AS day FROM raw_comments WHERE {IS_USABLE}
    UNION ALL SELECT comment_text, make_timestamp(epoch_us(received_at))::DATE FROM incoming_comments
),
{terms("comments")}, {TERM_HASHES},
placed AS MATERIALIZED (
    SELECT day, term, {bucket("1000")} AS bucket, NOT bool_or(day IS NULL) OVER (PARTITION BY term) AS unseen
    FROM occurrences JOIN term_hashes USING (term) JOIN texts USING (row_no)
),
shares AS (
    SELECT day, bucket, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share FROM placed GROUP BY day, bucket
),
sides AS (
    SELECT * FROM shares WHERE day IS NOT NULL
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT day) FROM shares WHERE day IS NOT NULL)), bucket, share
    FROM shares WHERE day IS NULL
),
divergences AS (
    SELECT day, sum(share * log2(share / mean)) / 2 AS divergence
    FROM (SELECT *, sum(share) OVER (PARTITION BY day, bucket) / 2 AS mean FROM sides)
    GROUP BY day HAVING sum(share) > 1.5
),
tallies AS (
    SELECT day, count(*) AS n, count(*) FILTER (unseen) AS n_unseen, count(DISTINCT term) FILTER (unseen) AS n_new
    FROM placed GROUP BY day
)
SELECT day, n_rows, coalesce(n, 0) AS n_occurrences, coalesce(n_unseen, 0) AS n_unseen,
    coalesce(n_new, 0) AS n_new_terms, divergence
FROM (SELECT day, count(*) AS n_rows FROM texts WHERE day IS NOT NULL GROUP BY day)
LEFT JOIN tallies USING (day) LEFT JOIN divergences USING (day)
"""

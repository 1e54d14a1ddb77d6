"""DuckDB SQL for the expected output of each streaming job after it processes a whole input table."""

from tonesieve.plans.evaluation_sql import MODEL_METRICS
from tonesieve.plans.inputs_sql import LABELLED_DELIVERIES
from tonesieve.plans.scoring_sql import SCORED_COMMENTS

LABELLED_FILES = f"""
WITH {LABELLED_DELIVERIES}
SELECT file_id, id, target, comment_text, toxicity_type, toxicity_topic FROM labelled
"""

SCORED_VERSIONS = f"""
WITH {SCORED_COMMENTS}
SELECT id, received_at, prediction AS target, probability, toxicity_type, toxicity_topic
FROM toxicity
JOIN (SELECT row_no, prediction AS toxicity_type FROM likeliest WHERE model = 'lr_type') USING (row_no)
JOIN (SELECT row_no, prediction AS toxicity_topic FROM likeliest WHERE model = 'lr_topic') USING (row_no)
QUALIFY row_number() OVER (PARTITION BY id, received_at, comment_text) = 1
"""

LATEST_SCORES = f"""
WITH {SCORED_COMMENTS}
SELECT id, received_at, probability, prediction, max(prediction) OVER (PARTITION BY id) = 1 AS ever_flagged
FROM toxicity
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, margin DESC) = 1
"""

HOURLY_FLAG_RATES = f"""
WITH {SCORED_COMMENTS}
SELECT publication_id, to_timestamp(floor(epoch(created_date) / 3600) * 3600) AS hour_start,
    count(*) AS n_rows, count(*) FILTER (prediction = 1) AS n_flagged, avg(prediction) AS flag_rate,
    count(*) FILTER (epoch_us(received_at) - epoch_us(created_date) > 3600e6) AS n_late
FROM toxicity WHERE publication_id IS NOT NULL AND created_date IS NOT NULL GROUP BY ALL
"""

RUNNING_METRICS = f"""
WITH {MODEL_METRICS}
SELECT run_id, model, n_pairs, last_scored_at, accuracy, weighted_precision, weighted_recall, weighted_f1
FROM summary
JOIN (SELECT run_id, model, max(scored_at) AS last_scored_at FROM pairs GROUP BY ALL) USING (run_id, model)
"""

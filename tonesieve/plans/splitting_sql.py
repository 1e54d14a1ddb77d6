"""DuckDB reference queries for the jobs that use the stable split."""

from tonesieve.plans.inputs_sql import (
    ENCODED_ARCHIVE,
    SPLIT_ARCHIVE,
    unpivot_labels_subquery,
)

STABLE_SPLIT = f"WITH {SPLIT_ARCHIVE} SELECT id, target, subset, fold FROM split"

CLASS_BALANCE = f"""
WITH {SPLIT_ARCHIVE}
SELECT label_kind, label, count(*) AS n_before,
    count(*) FILTER (subset = 'train') AS n_train, count(*) FILTER (subset = 'test') AS n_test,
    count(*) / (SELECT count(*) FROM split) AS share_before,
    count(*) FILTER (subset <> 'unused') / (SELECT nullif(count(*), 0) FROM split WHERE subset <> 'unused')
        AS share_after,
    count(DISTINCT fold)::INTEGER AS n_folds
FROM {unpivot_labels_subquery("split")} GROUP BY label_kind, label
"""

LABEL_INDICES = f"""
WITH {ENCODED_ARCHIVE}
SELECT id, subset, target_index, type_index, topic_index,
    unseen_target OR unseen_toxicity_type OR unseen_toxicity_topic AS has_unseen
FROM encoded
"""

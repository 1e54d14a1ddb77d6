"""DuckDB reference queries for the text jobs."""

from tonesieve.plans.inputs_sql import (
    ENCODED_ARCHIVE,
    LABELLED_ARCHIVE,
    TERM_HASHES,
    bucket,
    bucket_counts_cte,
    unpivot_labels_subquery,
    terms,
)

_ARCHIVE_TERMS = f"{LABELLED_ARCHIVE}, {terms('labelled')}"
_WIDTHS = "SELECT unnest([10, 100, 1000]) AS num_features"
_ALL_BUCKETS = f"(SELECT num_features, unnest(range(num_features))::INTEGER AS bucket FROM ({_WIDTHS}))"
_ROW_LABELS = unpivot_labels_subquery(
    "(SELECT row_no, target, toxicity_type, toxicity_topic FROM texts)"
)

_VECTORS = f"""{bucket_counts_cte(_WIDTHS)},
vectors AS (
    SELECT row_no, num_features, coalesce(buckets, []) AS buckets, coalesce(counts, []) AS counts
    FROM (SELECT row_no, unnest([10, 100, 1000]) AS num_features FROM texts)
    LEFT JOIN (
        SELECT row_no, num_features,
            list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS counts
        FROM bucket_counts GROUP BY ALL
    ) USING (row_no, num_features)
)"""

TOKEN_LISTS = f"WITH {_ARCHIVE_TERMS} SELECT id, tokens FROM texts"

TOKEN_ROWS = f"""
WITH {_ARCHIVE_TERMS}
SELECT *, token IN (SELECT lower(word) FROM stop_words) AS is_stop_word
FROM (SELECT id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS token FROM texts)
"""

TERM_LISTS = f"""
WITH {_ARCHIVE_TERMS}
SELECT id, terms, (len(tokens) - len(terms))::INTEGER AS n_removed FROM texts
"""

TERM_VECTORS = f"""
WITH {_ARCHIVE_TERMS}, {_VECTORS}
SELECT id, num_features, buckets, counts FROM texts JOIN vectors USING (row_no)
"""

BUCKET_STATISTICS = f"""
WITH {_ARCHIVE_TERMS}, {bucket_counts_cte(_WIDTHS)}
SELECT num_features, bucket, n_nonzero, max_count, total / nullif(n_rows, 0) AS mean_count,
    CASE WHEN n_rows < 2 THEN 0 ELSE sqrt((n_rows * squares - total * total) / (n_rows * (n_rows - 1))) END
    AS sd_count
FROM (
    SELECT num_features, bucket, count(n) AS n_nonzero, coalesce(max(n), 0) AS max_count,
        coalesce(sum(n), 0) AS total, coalesce(sum(n::BIGINT * n), 0) AS squares,
        (SELECT count(*) FROM texts) AS n_rows
    FROM {_ALL_BUCKETS} LEFT JOIN bucket_counts USING (num_features, bucket)
    GROUP BY num_features, bucket
)
"""

FEATURE_TABLE = f"""
WITH {ENCODED_ARCHIVE}, {terms("encoded")}, {_VECTORS}
SELECT id, subset, fold, target_index, type_index, topic_index, buckets, counts
FROM texts JOIN vectors USING (row_no) WHERE num_features = 1000
"""

VOCABULARY = f"""
WITH {_ARCHIVE_TERMS}
SELECT term, count(*) AS n_occurrences, count(DISTINCT row_no) AS n_rows,
    count(DISTINCT row_no) FILTER (target = 1) AS n_toxic_rows
FROM occurrences JOIN texts USING (row_no) GROUP BY term
"""

DISTINCTIVE_TERMS = f"""
WITH {_ARCHIVE_TERMS},
holders AS (SELECT DISTINCT row_no, term FROM occurrences WHERE term <> ''),
sizes AS (
    SELECT label_kind, label, count(*) AS rows_inside, (SELECT count(*) FROM texts) - count(*) AS rows_outside
    FROM {_ROW_LABELS} GROUP BY label_kind, label
),
tallies AS (
    SELECT label_kind, label, term, count(*) AS n_inside,
        (sum(count(*)) OVER (PARTITION BY label_kind, term) - count(*))::BIGINT AS n_outside
    FROM holders JOIN {_ROW_LABELS} USING (row_no) GROUP BY label_kind, label, term
)
SELECT label_kind, label, (row_number() OVER (
    PARTITION BY label_kind, label
    ORDER BY n_inside::HUGEINT * greatest(rows_outside, 1) - n_outside::HUGEINT * rows_inside DESC, term
))::INTEGER AS term_rank, term, n_inside, n_outside
FROM tallies JOIN sizes USING (label_kind, label)
QUALIFY term_rank <= 20
"""

BUCKET_COLLISIONS = f"""
WITH {_ARCHIVE_TERMS}, {TERM_HASHES},
placed AS (
    SELECT term, n, num_features, {bucket("num_features")} AS bucket FROM (
        SELECT *, unnest([10, 100, 1000]) AS num_features
        FROM (SELECT term, count(*) AS n FROM occurrences GROUP BY term) JOIN term_hashes USING (term)
    )
)
SELECT num_features, bucket, count(term) AS n_terms, coalesce(sum(n), 0)::BIGINT AS n_occurrences,
    first(term ORDER BY n DESC, term) AS top_term, coalesce(max(n), 0) AS top_occurrences
FROM {_ALL_BUCKETS} LEFT JOIN placed USING (num_features, bucket) GROUP BY num_features, bucket
"""

# Exact values for the two jobs that compute sketch-based estimates.
EXACT_VOCABULARY_SIZES = f"""
WITH {_ARCHIVE_TERMS}
SELECT label_kind, label, count(term) AS n_occurrences, count(DISTINCT term) AS n_terms
FROM (SELECT label_kind, label, row_no FROM {_ROW_LABELS} UNION ALL SELECT 'all', 'all', row_no FROM texts)
LEFT JOIN occurrences USING (row_no) GROUP BY label_kind, label
"""

EXACT_TERM_FREQUENCIES = f"""
WITH {_ARCHIVE_TERMS}
SELECT target, term, count(*) AS n_occurrences, (sum(count(*)) OVER (PARTITION BY target))::BIGINT AS n_total
FROM occurrences JOIN texts USING (row_no) GROUP BY target, term
"""

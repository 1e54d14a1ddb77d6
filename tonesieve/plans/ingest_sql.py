"""DuckDB reference queries for the ingest jobs."""

from tonesieve.plans.inputs_sql import (
    DELIVERED_RECORDS,
    IS_USABLE,
    NUMBER_PATTERN,
    labelled_cte,
)
from tonesieve.schema import COMMENT_COLUMNS

PARSED_RECORDS = f"WITH {DELIVERED_RECORDS} SELECT file_id, {', '.join(COMMENT_COLUMNS)} FROM records"

INFERRED_TYPES = rf"""
WITH {DELIVERED_RECORDS},
cells AS (SELECT unnest(fields) AS cell, generate_subscripts(fields, 1) AS ordinal FROM records),
header AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal
    FROM (SELECT {list(COMMENT_COLUMNS)} AS names)
)
SELECT column_name, ordinal::INTEGER AS ordinal, count(cell) AS n_values, CASE
    WHEN count(cell) = 0 THEN 'string'
    WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL)
        THEN 'int'
    WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
        THEN 'bigint'
    WHEN bool_and(regexp_matches(cell, '{NUMBER_PATTERN}')) THEN 'double'
    WHEN bool_and(
        regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?([+-]\d\d(:?\d\d)?)?')
        AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL
    ) THEN 'timestamp'
    ELSE 'string'
END AS inferred_type
FROM header LEFT JOIN (SELECT * FROM cells WHERE cell IS NOT NULL) USING (ordinal)
GROUP BY column_name, ordinal
"""

FILE_VALIDATION_COUNTS = f"""
WITH {DELIVERED_RECORDS}
SELECT file_id, count(n_fields) AS n_records,
    count(*) FILTER (n_fields <> {len(COMMENT_COLUMNS)}) AS n_malformed,
    count(*) FILTER (contains(comment_text, chr(10))) AS n_multi_line,
    count(*) FILTER ({IS_USABLE}) AS n_usable
FROM comment_files LEFT JOIN records USING (file_id)
GROUP BY file_id
"""

MERGED_LABELS = f"""
WITH {DELIVERED_RECORDS},
sources AS (
    SELECT records.*, delivered_at FROM records JOIN comment_files USING (file_id)
    UNION ALL BY NAME SELECT * FROM raw_comments
),
{labelled_cte("sources")}
SELECT id, target, comment_text, toxicity_type, toxicity_topic, file_id FROM labelled
QUALIFY rank() OVER (PARTITION BY id ORDER BY delivered_at DESC NULLS LAST, file_id DESC) = 1
"""

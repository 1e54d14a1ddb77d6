"""Common table expressions (CTEs) and SQL expressions shared by the DuckDB reference queries."""

from tonesieve.schema import COMMENT_COLUMNS, TOPIC_SCORES, TYPE_SCORES

IS_USABLE = (
    "comment_text IS NOT NULL AND target IS NOT NULL AND regexp_matches(id, '^[0-9]')"
)

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"
NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN){_WHITESPACE_PATTERN}*$"


def number(text: str) -> str:
    """Build an expression that parses a string as a double, or yields null if it is not numeric."""
    return f"TRY_CAST(regexp_extract({text}, '{NUMBER_PATTERN}', 1) AS DOUBLE)"


def score_expr(column: str) -> str:
    """Build an expression that parses a score like ``number``, treating null input as 0."""
    return number(f"coalesce({column}, '0')")


def candidates_expr(score_columns: tuple[str, ...]) -> str:
    """Build an expression for the list of label candidates as (score, name) structs."""
    structs = [
        f"{{'score': {score_expr(name)}, 'name': '{name}'}}" for name in score_columns
    ]
    return f"[{', '.join(structs)}, {{'score': 0::DOUBLE, 'name': 'NotApplicable'}}]"


def top_candidate_expr(candidates: str, condition: str = "c.score IS NOT NULL") -> str:
    """Build an expression for the top-scoring candidate matching ``condition``, breaking ties by greatest name."""
    return f"list_max(list_filter({candidates}, lambda c: {condition}))"


def labelled_cte(source: str) -> str:
    """Build the ``labelled`` CTE: the usable rows of ``source``, with standard and strict labels."""
    type_candidates = candidates_expr(TYPE_SCORES)
    topic_candidates = candidates_expr(TOPIC_SCORES)
    return f"""
labelled AS (
    SELECT * EXCLUDE (target),
        CASE WHEN share < 0.5 THEN 0 ELSE 1 END AS target,
        coalesce(NOT isnan(share), false) AS readable,
        {top_candidate_expr("types")}.name AS toxicity_type,
        {top_candidate_expr("topics")}.name AS toxicity_topic,
        coalesce({top_candidate_expr("types", "c.score > 0")}.name, 'NotApplicable') AS strict_type,
        coalesce({top_candidate_expr("topics", "c.score > 0")}.name, 'NotApplicable') AS strict_topic
    FROM (
        SELECT *, {number("target")} AS share, {type_candidates} AS types, {topic_candidates} AS topics
        FROM {source} WHERE {IS_USABLE}
    )
)"""


def unpivot_labels_subquery(source: str) -> str:
    """Build a subquery that unpivots each labelled row into three rows of ``label_kind`` and ``label``."""
    return f"""(
    SELECT 'target' AS label_kind, target::VARCHAR AS label, * FROM {source}
    UNION ALL SELECT 'type', toxicity_type, * FROM {source}
    UNION ALL SELECT 'topic', toxicity_topic, * FROM {source}
)"""


def terms(source: str) -> str:
    """Build the CTEs ``texts`` (adds ``row_no``, ``tokens``, ``terms``) and ``occurrences`` (one row per term)."""
    return f"""
texts AS MATERIALIZED (
    SELECT * EXCLUDE (words), row_number() OVER () AS row_no,
        list_filter(tokens, lambda t: NOT list_contains(words, t)) AS terms
    FROM (
        SELECT *, (SELECT list(lower(word)) FROM stop_words) AS words,
            CASE WHEN regexp_full_match(comment_text, '{_WHITESPACE_PATTERN}+') THEN []::VARCHAR[]
            ELSE string_split(rtrim(regexp_replace(lower(comment_text), '{_WHITESPACE_PATTERN}', ' ', 'g'), ' '), ' ')
            END AS tokens
        FROM {source} WHERE comment_text IS NOT NULL
    )
),
occurrences AS (SELECT row_no, unnest(terms) AS term FROM texts)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296)::UBIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | ({value} >> {32 - bits}))"


# ``term_hashes`` CTE: the signed MurmurHash3 (x86, 32-bit, seed 42) of every term in ``occurrences``.
TERM_HASHES = f"""
term_hashes AS MATERIALIZED (
    WITH bytes AS (SELECT DISTINCT term, strlen(term) AS n, hex(term) || '00000000' AS b FROM occurrences),
    words AS (
        SELECT term, n, [
            ('0x' || b[i + 7:i + 8] || b[i + 5:i + 6] || b[i + 3:i + 4] || b[i + 1:i + 2])::UBIGINT
            FOR i IN generate_series(0, 2 * n, 8)
        ] AS ks FROM bytes
    ),
    mixed AS (
        SELECT term, n, [{_multiply_uint32(_rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593)} FOR k IN ks] AS ks
        FROM words
    ),
    body AS (
        SELECT term, xor(xor(list_reduce(
            list_prepend(42::UBIGINT, ks[1:n // 4]),
            lambda h, k: (({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % 4294967296)::UBIGINT
        ), ks[-1]), n::UBIGINT) AS h FROM mixed
    ),
    once AS (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM body),
    twice AS (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM once)
    SELECT term, (xor(h, h >> 16)::BIGINT + 2147483648) % 4294967296 - 2147483648 AS hash FROM twice
)"""


def bucket(num_buckets: str) -> str:
    """Build an expression that maps ``hash`` to a non-negative bucket index below ``num_buckets``."""
    return f"((hash % {num_buckets} + {num_buckets}) % {num_buckets})::INTEGER"


def bucket_counts_cte(num_features_query: str) -> str:
    """Build the ``bucket_counts`` CTE: term counts per row and bucket for each ``num_features`` the query returns."""
    return f"""{TERM_HASHES},
bucket_counts AS (
    SELECT row_no, num_features, {bucket("num_features")} AS bucket, count(*)::INTEGER AS n
    FROM (
        SELECT row_no, hash, unnest((SELECT list(DISTINCT num_features) FROM ({num_features_query}))) AS num_features
        FROM occurrences JOIN term_hashes USING (term)
    )
    GROUP BY ALL
)"""


def _salted_id_hash(salt: str) -> str:
    return f"('0x' || md5('{salt}:' || id)[1:8])::BIGINT"


LABELLED_ARCHIVE = labelled_cte("raw_comments")

# ``split`` CTE: the labelled archive with its deterministic ``subset`` and ``fold``.
SPLIT_ARCHIVE = f"""{LABELLED_ARCHIVE},
split AS (
    SELECT *, CASE WHEN subset = 'train' THEN ({_salted_id_hash("fold")} % 3)::INTEGER END AS fold
    FROM (
        SELECT *, CASE
            WHEN target = 0 AND {_salted_id_hash("balance")} % 100 >= 50 THEN 'unused'
            WHEN {_salted_id_hash("split")} % 100 < 80 THEN 'train'
            ELSE 'test'
        END AS subset
        FROM labelled
    )
)"""


def _label_index_expr(column: str) -> str:
    labels_by_frequency = f"""(
        SELECT coalesce(list(name ORDER BY n DESC, name), [])
        FROM (SELECT {column}::VARCHAR AS name, count(*) AS n FROM split WHERE subset = 'train' GROUP BY 1)
    )"""
    return f"""
        list_position({labels_by_frequency}, {column}::VARCHAR) IS NULL AS unseen_{column},
        coalesce(list_position({labels_by_frequency}, {column}::VARCHAR) - 1, len({labels_by_frequency}))::DOUBLE"""


# ``encoded`` CTE: the training and test rows of ``split`` with their label indices.
ENCODED_ARCHIVE = f"""{SPLIT_ARCHIVE},
encoded AS (
    SELECT *, {_label_index_expr("target")} AS target_index, {_label_index_expr("toxicity_type")} AS type_index,
        {_label_index_expr("toxicity_topic")} AS topic_index
    FROM split WHERE subset <> 'unused'
)"""

_NAMED_FIELDS = ", ".join(
    f"fields[{index + 1}] AS {name}" for index, name in enumerate(COMMENT_COLUMNS)
)

# ``records`` CTE: the data records of the delivered files. A line continues the previous record if it
# starts inside a quoted field, i.e. an odd number of quotes precedes it in its file.
DELIVERED_RECORDS = f"""
lines AS (
    SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT file_id, regexp_extract_all(content, '[^\\n]*\\n|[^\\n]+') AS pieces FROM comment_files)
),
quoting AS (
    SELECT *, len(line) - len(replace(line, '"', '')) AS n_quotes,
        sum(len(line) - len(replace(line, '"', ''))) OVER (PARTITION BY file_id ORDER BY line_no) AS so_far
    FROM lines
),
record_texts AS (
    SELECT file_id, record_no, string_agg(line, '' ORDER BY line_no) AS record
    FROM (
        SELECT file_id, line_no,
            CASE WHEN so_far % 2 = 0 THEN regexp_replace(line, '\\r?\\n$', '') ELSE line END AS line,
            count_if((so_far - n_quotes) % 2 = 0) OVER (PARTITION BY file_id ORDER BY line_no) AS record_no
        FROM quoting
    )
    GROUP BY file_id, record_no
),
records AS (
    SELECT file_id, len(fields) AS n_fields, fields, {_NAMED_FIELDS}
    FROM (
        SELECT file_id, [
            nullif(CASE
                WHEN f LIKE ',"%' THEN replace(regexp_extract(f, '^,"((?:[^"]|"")*)', 1), '""', '"')
                ELSE f[2:]
            END, '')
            FOR f IN regexp_extract_all(',' || record, ',(?:"(?:[^"]|"")*"?|[^,]*)')
        ] AS fields
        FROM record_texts WHERE record <> ''
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY record_no) > 1
    )
)"""

LABELLED_DELIVERIES = f"{DELIVERED_RECORDS}, {labelled_cte('records')}"

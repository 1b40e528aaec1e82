"""DuckDB reference queries over the input tables. Tests use them to verify the results that SQL can express."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
QUALIFY rank <= 10
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""

LICENSE_PHRASE_POSITIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, len(words) AS n_words, [hit FOR hit IN [
        {'place': i - 1, 'label': CASE
            WHEN words[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN words[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN words[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
        END} FOR i IN range(1, len(words) + 1)
    ] IF hit.label IS NOT NULL] AS hits
    FROM split
)
SELECT doc_id, n_words, len(hits) AS n_base, hits[1].place AS first_word, hits[-1].place AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([hit.label FOR hit IN hits])), ','), '') AS base_labels
FROM places
"""

RECORD_SIZES_SQL = (
    "SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents"
)

# `level` is the token budget per unit of weight left for uncapped sources, maximised over the number of capped sources.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER scarcer - source_size))
         / (sum(weight) OVER () - sum(weight) OVER scarcer + weight) AS level
    FROM sources WINDOW scarcer AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

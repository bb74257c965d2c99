"""DuckDB reference queries that compute the expected results of the jobs expressible in SQL."""

_WORDS_TEMPLATE = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REMAINING_WORDS = f"""
    WITH listed AS (SELECT doc_id, {_WORDS_TEMPLATE.format(text="text")} AS words FROM documents),
    words AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM listed
    ), runs AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
        ) AS run
        FROM words
    ), repeats AS (
        SELECT * EXCLUDE (run), place + 19 <= n_words
            AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS starts_repeat
        FROM runs
    ), judged AS (
        SELECT *, bool_or(starts_repeat) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING
        ) AS is_removed
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE listed AS (
        SELECT doc_id, {_WORDS_TEMPLATE.format(text=_LOWER_CASE)} AS words FROM documents
    ), words AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM listed
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
        ) AS shingle
        FROM words QUALIFY place <= greatest(n_words - 2, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sized a JOIN sized b USING (shingle) GROUP BY one, other, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS one FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links USING (one)
    )
    SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

BASE_MENTIONS = r"""
    WITH kinds (rank, kind, pattern) AS (
        VALUES (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
               (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
               (3, 'card', '[0-9]([\x20-]?[0-9])+'),
               (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
    ), pieces AS (
        SELECT doc_id, rank, kind, unnest(regexp_extract_all(text, pattern)) AS value,
               unnest(regexp_split_to_array(text, pattern)) AS gap,
               generate_subscripts(regexp_extract_all(text, pattern), 1) AS place
        FROM documents, kinds
    ), found AS (
        SELECT *, regexp_extract_all(reverse(value), '[0-9]')::INT[] AS digits,
               sum(length(gap || value)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop
        FROM pieces WHERE value IS NOT NULL
    ), mentions AS (
        SELECT *, concat_ws(':', kind, stop - length(value), stop) AS span FROM found
        WHERE CASE kind
            WHEN 'ip' THEN list_max(string_split(value, '.')::DOUBLE[]) <= 255
            WHEN 'card' THEN len(digits) BETWEEN 13 AND 19 AND list_sum(list_transform(
                digits, lambda digit, i: if(i % 2 = 1, digit, 2 * digit % 10 + digit // 5)
            )) % 10 = 0
            WHEN 'phone' THEN len(digits) BETWEEN 9 AND 15
            ELSE true END
    )
    SELECT doc_id, count(*) FILTER (kind = 'email') AS n_email,
           count(*) FILTER (kind = 'ip') AS n_ip, count(*) FILTER (kind = 'card') AS n_card,
           count(*) FILTER (kind = 'phone') AS n_phone,
           sha256(coalesce(string_agg(span, ',' ORDER BY rank, stop), '')) AS base_sha256
    FROM documents LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""

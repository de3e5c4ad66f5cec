"""DuckDB reference queries for the exact corpus reports, written for clarity rather than speed."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BYTE_DEDUP_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
places AS (SELECT doc_id, data, unnest(range(1, octet_length(data) + 1)) AS i FROM texts),
bytes AS (
    SELECT doc_id, i, hex(data[i:i]) AS byte, md5_number(data[i:i + 199]) AS following,
           i + 199 <= octet_length(data) AS whole
    FROM places
),
repeats AS (
    SELECT following, true AS repeated FROM bytes WHERE whole GROUP BY 1 HAVING count(*) > 1
),
judged AS (
    SELECT doc_id, i, byte,
           count(repeated) OVER (own ROWS 199 PRECEDING) > 0 AS removed,
           count(repeated) OVER (own ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) > 0 AS continues
    FROM bytes LEFT JOIN repeats USING (following)
    WINDOW own AS (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(i) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT continues) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

WORD_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
starts AS (
    SELECT doc_id, i, word,
           whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, i) > 1 AS repeated
    FROM passages
),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY i ROWS 19 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(i) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY i = 1 OR count(*) OVER ahead = 4
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY 1, 2
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY 1, 2
"""

HOST_QUALITY_SQL = rf"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           nullif(regexp_extract(lower(trim(source, ' ')),
               '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)', 1), '') AS host
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
passages AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeats AS (SELECT * FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 8)) AS place FROM repeats)
    GROUP BY 1
),
signals AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > len(lines)
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
    FROM texts LEFT JOIN covered USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS docs, count(*) FILTER (failed) AS failures
    FROM signals WHERE host IS NOT NULL GROUP BY 1
),
pooled AS (
    SELECT *, count(*) OVER () - 1 AS freedom, sum(docs) OVER () AS total,
           sum(failures) OVER () / total AS mean
    FROM hosts
),
moments AS (
    SELECT *, mean * (1 - mean) AS noise,
           sum(docs * (failures / docs - mean) ** 2) OVER () - noise * freedom AS excess,
           noise * (total - sum(docs * docs) OVER () / total - freedom) AS room
    FROM pooled
),
rates AS (
    SELECT host, IF(excess > 0 AND room > 0, room / excess - 1, total) AS fitted,
           least(greatest(fitted, 1), total) AS prior,
           (failures + mean * prior) / (docs + prior) AS rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND coalesce(rate <= 0.5, true) AS kept, host, rate AS host_failure_rate,
       coalesce(rate <= 0.5, true) AS host_kept
FROM signals LEFT JOIN rates USING (host)
"""

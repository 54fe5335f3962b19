"""DuckDB reference queries for corpus jobs that can be expressed in SQL. Tests compare them with the job output."""

# This query compares word windows by their text rather than by hash.
WORDS_KEPT_AFTER_PASSAGE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, CASE WHEN place + 35 <= n_words THEN string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS passage
    FROM words
), counted AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
), runs AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM marked WHERE removed
), spans AS (
    SELECT doc_id, list(span ORDER BY span) AS removed_spans
    FROM (SELECT doc_id, {'start': min(place), 'end': max(place) + 1} AS span FROM runs GROUP BY doc_id, run)
    GROUP BY doc_id
), totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256, coalesce(removed_spans, []) AS removed_spans
FROM split LEFT JOIN totals USING (doc_id) LEFT JOIN spans USING (doc_id)
"""

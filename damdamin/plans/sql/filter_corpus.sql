-- Reference result of the filter_corpus job, in DuckDB SQL over the input tables
-- registered as views under their own names.
WITH cur AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id
            ORDER BY ingested_at DESC, edited_at DESC NULLS LAST,
                text NULLS FIRST, channel_id, parent_id NULLS FIRST, author_handle NULLS FIRST,
                platform, lang NULLS FIRST, created_at NULLS FIRST, likes NULLS FIRST,
                shares NULLS FIRST) AS _rn
        FROM posts)
    WHERE _rn = 1)
SELECT post_id, lang, text FROM cur
WHERE text IS NOT NULL
    AND length(regexp_replace(text, '^\s+|\s+$', '', 'g')) >= 10
    AND lower(trim(lang)) IN ('tl', 'taglish')

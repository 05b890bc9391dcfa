-- Reference result of the lang_mix_by_platform job, in DuckDB SQL over the input tables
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
    WHERE _rn = 1),
g AS (
    SELECT platform, coalesce(lower(trim(lang)), 'unknown') AS lang, count(*) AS n
    FROM cur GROUP BY ALL)
SELECT platform, lang, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY platform) AS share
FROM g

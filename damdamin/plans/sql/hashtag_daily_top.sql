-- Reference result of the hashtag_daily_top job, in DuckDB SQL over the input tables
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
tags AS (
    SELECT DISTINCT post_id, CAST(coalesce(created_at, ingested_at) AS DATE) AS day,
        unnest(regexp_extract_all(lower(text), '#([\p{L}\p{Nd}_]+)', 1)) AS hashtag
    FROM cur),
counts AS (SELECT day, hashtag, count(*) AS n_posts FROM tags GROUP BY day, hashtag)
SELECT day, hashtag, CAST(n_posts AS BIGINT) AS n_posts,
    CAST(row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, hashtag) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 5

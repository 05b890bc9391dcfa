-- Reference result of the latest_post_versions job, in DuckDB SQL over the input tables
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
versions AS (
    SELECT post_id, count(*) AS n_versions, min(first_seen) AS first_seen
    FROM (SELECT post_id, text, edited_at, min(ingested_at) AS first_seen
          FROM posts GROUP BY post_id, text, edited_at)
    GROUP BY post_id)
SELECT c.post_id, c.channel_id, c.parent_id, c.author_handle, c.platform, c.lang, c.text,
    c.created_at, c.edited_at, c.ingested_at, c.likes, c.shares,
    CAST(v.n_versions AS BIGINT) AS n_versions, v.first_seen
FROM cur c JOIN versions v USING (post_id)

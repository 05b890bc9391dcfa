-- Reference result of the ingest_posts job, in DuckDB SQL over the input tables
-- registered as views under their own names.
SELECT post_id, channel_id, parent_id, author_handle, platform, lower(trim(lang)) AS lang,
    text, created_at, edited_at, ingested_at, likes, shares,
    CAST(CASE WHEN created_at IS NULL OR created_at > ingested_at THEN ingested_at
              ELSE created_at END AS DATE) AS post_date
FROM posts
WHERE post_id IS NOT NULL AND channel_id IS NOT NULL AND ingested_at IS NOT NULL
    AND platform IN ('facebook', 'twitter', 'youtube', 'tiktok', 'forum')

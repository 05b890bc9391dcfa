-- Reference result of the exact_duplicate_posts job, in DuckDB SQL over the input tables
-- registered as views under their own names.
SELECT post_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
    CAST(sum(copies) - count(*) AS BIGINT) AS n_extra
FROM (SELECT post_id, count(*) AS copies FROM posts
      GROUP BY post_id, channel_id, parent_id, author_handle, platform, lang, text,
          created_at, edited_at, ingested_at, likes, shares)
GROUP BY post_id HAVING sum(copies) > count(*)

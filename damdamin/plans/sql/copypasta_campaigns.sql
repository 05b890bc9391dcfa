-- Reference result of the copypasta_campaigns job, in DuckDB SQL over the input tables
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
cur_n1 AS (
    SELECT *, regexp_replace(regexp_replace(replace(lower(text), '’', ''''),
        '(?:https?://|www\.)\S+', ' ', 'g'), '(?:^|\s)\S*@\S+', ' ', 'g') AS _n1
    FROM cur),
cur_n2 AS (SELECT *, string_split(_n1, '') AS _ch FROM cur_n1),
cur_norm AS (
    SELECT * EXCLUDE (_n1, _ch),
        trim(regexp_replace(array_to_string(list_filter(_ch, lambda x, i: NOT (
            i > 3 AND x = _ch[i - 1] AND x = _ch[i - 2] AND x = _ch[i - 3]
            AND regexp_matches(x, '^\p{L}$'))), ''), '\s+', ' ', 'g')) AS norm_text
    FROM cur_n2),
c AS (
    SELECT post_id, author_handle, channel_id, created_at,
        array_to_string(coalesce(regexp_extract_all(norm_text, '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*(?:[''-][\p{L}\p{N}][\p{L}\p{M}\p{N}]*)*'), []::VARCHAR[]), ' ') AS content
    FROM cur_norm)
SELECT content, CAST(count(*) AS BIGINT) AS n_posts,
    CAST(count(DISTINCT author_handle) AS BIGINT) AS n_authors,
    CAST(count(DISTINCT channel_id) AS BIGINT) AS n_channels,
    arg_min(post_id, (created_at IS NULL, created_at, post_id)) AS first_post_id
FROM c WHERE content <> ''
GROUP BY content HAVING count(DISTINCT author_handle) >= 5

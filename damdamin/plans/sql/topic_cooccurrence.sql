-- Reference result of the topic_cooccurrence job, in DuckDB SQL over the input tables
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
words AS (SELECT DISTINCT post_id, unnest(coalesce(regexp_extract_all(norm_text, '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*(?:[''-][\p{L}\p{N}][\p{L}\p{M}\p{N}]*)*'), []::VARCHAR[])) AS keyword FROM cur_norm),
kw AS (
    SELECT DISTINCT topic, lower(trim(keyword)) AS keyword FROM topic_keywords
    WHERE lower(trim(keyword)) <> ''),
hits AS (SELECT DISTINCT post_id, topic FROM words JOIN kw USING (keyword)),
tagged AS (
    SELECT post_id, topic FROM hits
    UNION ALL
    SELECT post_id, 'other' FROM cur WHERE post_id NOT IN (SELECT post_id FROM hits)),
t AS (SELECT DISTINCT post_id, topic FROM tagged WHERE topic <> 'other'),
sizes AS (SELECT topic, count(*) AS n FROM t GROUP BY topic),
pairs AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_posts
    FROM t a JOIN t b ON a.post_id = b.post_id AND a.topic < b.topic
    GROUP BY ALL)
SELECT topic_a, topic_b, CAST(n_posts AS BIGINT) AS n_posts,
    n_posts / (sa.n + sb.n - n_posts) AS jaccard
FROM pairs JOIN sizes sa ON sa.topic = topic_a JOIN sizes sb ON sb.topic = topic_b

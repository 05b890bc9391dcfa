-- Reference result of the emerging_terms job, in DuckDB SQL over the input tables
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
t AS (
    SELECT post_id, CAST(date_trunc('week', CAST(coalesce(created_at, ingested_at) AS DATE)) AS DATE)
            AS week,
        coalesce(regexp_extract_all(norm_text, '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*(?:[''-][\p{L}\p{N}][\p{L}\p{M}\p{N}]*)*'), []::VARCHAR[]) AS tokens
    FROM cur_norm),
terms AS (SELECT DISTINCT post_id, week, unnest(list_filter(tokens, lambda w: NOT list_contains(['ang', 'ng', 'sa', 'na', 'ay', 'mga', 'si', 'ni', 'po', 'the', 'and', 'is', 'to', 'of', 'not', 'hindi'], w) OR list_contains(['hindi', 'di', 'wala', 'walang', 'huwag', 'no', 'not', 'nor', 'never'], w))) AS term FROM t),
c AS (SELECT week, term, count(*) AS n_posts FROM terms GROUP BY ALL),
g AS (
    SELECT a.week, a.term, a.n_posts,
        (a.n_posts + 1) / (coalesce(b.n_posts, 0) + 1) AS growth
    FROM c a LEFT JOIN c b ON b.term = a.term AND b.week = a.week - INTERVAL 7 DAYS
    WHERE a.n_posts >= 20)
SELECT week, term, CAST(n_posts AS BIGINT) AS n_posts, growth,
    CAST(row_number() OVER (PARTITION BY week ORDER BY growth DESC, term) AS INTEGER) AS rank
FROM g QUALIFY rank <= 10

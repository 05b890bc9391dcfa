-- Reference result of the build_training_set job, in DuckDB SQL over the input tables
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
ann AS (
    SELECT DISTINCT annotation_id, post_id, annotator_id, lower(trim(label)) AS label, labelled_at
    FROM annotations
    WHERE lower(trim(label)) IN ('negative', 'neutral', 'positive')),
latest AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id, annotator_id
            ORDER BY labelled_at DESC, annotation_id DESC) AS _rn
        FROM ann)
    WHERE _rn = 1),
votes AS (SELECT post_id, label, count(*) AS n FROM latest GROUP BY post_id, label),
tops AS (SELECT post_id, sum(n) AS n_annotators, max(n) AS top FROM votes GROUP BY post_id),
resolved AS (
    SELECT v.post_id, any_value(v.label) AS label, any_value(t.n_annotators) AS n_annotators,
        any_value(v.n) AS n_agree
    FROM votes v JOIN tops t ON v.post_id = t.post_id AND v.n = t.top
    GROUP BY v.post_id
    HAVING count(*) = 1),
labelled AS (SELECT c.post_id, c.text, r.label FROM cur c JOIN resolved r USING (post_id)),
labelled_n1 AS (
    SELECT *, regexp_replace(regexp_replace(replace(lower(text), '’', ''''),
        '(?:https?://|www\.)\S+', ' ', 'g'), '(?:^|\s)\S*@\S+', ' ', 'g') AS _n1
    FROM labelled),
labelled_n2 AS (SELECT *, string_split(_n1, '') AS _ch FROM labelled_n1),
labelled_norm AS (
    SELECT * EXCLUDE (_n1, _ch),
        trim(regexp_replace(array_to_string(list_filter(_ch, lambda x, i: NOT (
            i > 3 AND x = _ch[i - 1] AND x = _ch[i - 2] AND x = _ch[i - 3]
            AND regexp_matches(x, '^\p{L}$'))), ''), '\s+', ' ', 'g')) AS norm_text
    FROM labelled_n2),
content AS (
    SELECT post_id, text, label, array_to_string(coalesce(regexp_extract_all(norm_text, '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*(?:[''-][\p{L}\p{N}][\p{L}\p{M}\p{N}]*)*'), []::VARCHAR[]), ' ') AS content
    FROM labelled_norm),
groups AS (
    SELECT content, min(post_id) AS post_id, count(*) AS n_copies
    FROM content WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT label) = 1),
dedup AS (
    SELECT c.post_id, c.text, c.content, c.label, g.n_copies
    FROM content c JOIN groups g USING (post_id)),
split AS (
    SELECT *, ('0x' || substr(md5('42:' || content), 1, 8))::BIGINT AS h,
        CASE WHEN h % 100 < 70 THEN 'train' WHEN h % 100 < 85 THEN 'validation' ELSE 'test' END
            AS split,
        CAST((h // 100) % 5 AS INTEGER) AS fold
    FROM dedup)
SELECT post_id, text, content, label, split FROM split

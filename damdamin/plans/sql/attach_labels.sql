-- Reference result of the attach_labels job, in DuckDB SQL over the input tables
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
    HAVING count(*) = 1)
SELECT c.post_id, c.text, r.label FROM cur c JOIN resolved r USING (post_id)

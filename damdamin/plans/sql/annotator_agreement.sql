-- Reference result of the annotator_agreement job, in DuckDB SQL over the input tables
-- registered as views under their own names.
WITH ann AS (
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
pairs AS (
    SELECT a.post_id, a.annotator_id AS annotator_a, b.annotator_id AS annotator_b,
        a.label AS label_a, b.label AS label_b
    FROM latest a JOIN latest b ON a.post_id = b.post_id AND a.annotator_id <> b.annotator_id)
SELECT annotator_a AS annotator_id, CAST(count(DISTINCT post_id) AS BIGINT) AS n_posts,
    CAST(count(*) AS BIGINT) AS n_pairs, avg(CASE WHEN label_a = label_b THEN 1.0 ELSE 0.0 END) AS agree_rate
FROM pairs GROUP BY annotator_a

-- Reference result of the label_quality_by_batch job, in DuckDB SQL over the input tables
-- registered as views under their own names.
WITH a AS (SELECT DISTINCT * FROM annotations),
batch_rows AS (
    SELECT batch, count(*) AS n_rows,
        count(*) FILTER (WHERE lower(trim(label)) IS NULL
            OR lower(trim(label)) NOT IN ('negative', 'neutral', 'positive')) AS n_invalid
    FROM a GROUP BY batch),
ann AS (
    SELECT annotation_id, post_id, annotator_id, lower(trim(label)) AS label, labelled_at, batch
    FROM a
    WHERE lower(trim(label)) IN ('negative', 'neutral', 'positive')),
latest AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id, annotator_id
            ORDER BY labelled_at DESC, annotation_id DESC) AS _rn
        FROM ann)
    WHERE _rn = 1),
pairs AS (
    SELECT x.batch, CASE WHEN x.label = y.label THEN 1 ELSE 0 END AS agree
    FROM latest x JOIN latest y ON x.post_id = y.post_id AND x.annotator_id <> y.annotator_id),
compared AS (SELECT batch, count(*) AS n_pairs, sum(agree) AS n_agree FROM pairs GROUP BY batch)
SELECT r.batch, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(r.n_invalid AS BIGINT) AS n_invalid,
    r.n_invalid / r.n_rows AS invalid_share, CAST(coalesce(c.n_pairs, 0) AS BIGINT) AS n_pairs,
    c.n_agree / c.n_pairs AS agree_rate
FROM batch_rows r LEFT JOIN compared c USING (batch)

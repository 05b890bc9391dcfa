-- Reference result of the annotator_confusion job, in DuckDB SQL over the input tables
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
    FROM latest a JOIN latest b ON a.post_id = b.post_id AND a.annotator_id <> b.annotator_id),
labels AS (SELECT unnest(['negative', 'neutral', 'positive']) AS label),
grid AS (SELECT a.label AS label_a, b.label AS label_b FROM labels a, labels b),
cells AS (
    SELECT g.label_a, g.label_b, count(p.post_id) AS n
    FROM grid g LEFT JOIN pairs p ON p.label_a = g.label_a AND p.label_b = g.label_b
    GROUP BY ALL),
total AS (SELECT sum(n) AS n FROM cells),
p_o AS (SELECT sum(n) FILTER (WHERE label_a = label_b) / (SELECT n FROM total) AS v FROM cells),
members AS (
    SELECT label, sum(n) AS m FROM (
        SELECT label_a AS label, n FROM cells UNION ALL SELECT label_b, n FROM cells)
    GROUP BY label),
p_e AS (SELECT sum((m / (2 * (SELECT n FROM total))) ** 2) AS v FROM members)
SELECT label_a, label_b, CAST(n AS BIGINT) AS n, n / (SELECT n FROM total) AS share,
    ((SELECT v FROM p_o) - (SELECT v FROM p_e)) / (1 - (SELECT v FROM p_e)) AS kappa
FROM cells

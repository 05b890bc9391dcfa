-- Reference result of the review_weak_labels job, in DuckDB SQL over the input tables
-- registered as views under their own names.
WITH rev AS (SELECT DISTINCT * FROM reviews),
weak AS (
    SELECT review_id, business_id, body, rating,
        CASE WHEN rating IN (1, 2) THEN 'negative' WHEN rating = 3 THEN 'neutral'
             ELSE 'positive' END AS label
    FROM rev
    WHERE rating BETWEEN 1 AND 5 AND body IS NOT NULL
        AND trim(regexp_replace(body, '\s', ' ', 'g')) <> '')
SELECT review_id, business_id, body, rating, label FROM weak

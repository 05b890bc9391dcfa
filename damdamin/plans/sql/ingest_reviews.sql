-- Reference result of the ingest_reviews job, in DuckDB SQL over the input tables
-- registered as views under their own names.
WITH rev AS (SELECT DISTINCT * FROM reviews)
SELECT review_id, business_id, reviewer_handle, rating, title, body, lang, source, created_at,
    helpful_votes
FROM rev WHERE rating IS NULL OR rating BETWEEN 1 AND 5

-- Reference result of the ingest_annotations job, in DuckDB SQL over the input tables
-- registered as views under their own names.
SELECT DISTINCT annotation_id, post_id, annotator_id, lower(trim(label)) AS label,
    confidence, labelled_at, batch
FROM annotations
WHERE lower(trim(label)) IN ('negative', 'neutral', 'positive')

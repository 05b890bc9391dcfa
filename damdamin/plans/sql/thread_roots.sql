-- Reference result of the thread_roots job, in DuckDB SQL over the input tables
-- registered as views under their own names.
WITH RECURSIVE links AS (
    SELECT post_id, min(parent_id) AS parent_id FROM posts GROUP BY post_id),
bound AS (SELECT count(*) AS n FROM links),
walk(post_id, cur, depth) AS (
    SELECT post_id, post_id, 0 FROM links
    UNION ALL
    SELECT w.post_id, l.parent_id, w.depth + 1
    FROM walk w JOIN links l ON l.post_id = w.cur
    WHERE l.parent_id IS NOT NULL AND w.depth <= (SELECT n FROM bound)),
last AS (SELECT post_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY post_id)
SELECT post_id,
    CASE WHEN depth > (SELECT n FROM bound) THEN NULL ELSE cur END AS root_id,
    CAST(CASE WHEN depth > (SELECT n FROM bound) THEN -1 ELSE depth END AS INTEGER) AS depth,
    CASE WHEN depth > (SELECT n FROM bound) THEN false
         ELSE cur NOT IN (SELECT post_id FROM links) END AS orphan
FROM last

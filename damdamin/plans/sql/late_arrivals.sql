-- Reference result of the late_arrivals job, in DuckDB SQL over the input tables
-- registered as views under their own names.
WITH d AS (
    SELECT CAST(ingested_at AS DATE) AS day, epoch_us(ingested_at) - epoch_us(created_at) AS delay_us
    FROM posts)
SELECT day, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE delay_us IS NULL) AS BIGINT) AS n_no_time,
    CAST(count(*) FILTER (WHERE delay_us > 86400000000) AS BIGINT) AS n_late,
    CAST(count(*) FILTER (WHERE delay_us < 0) AS BIGINT) AS n_skewed,
    CAST(max(delay_us) // 1000000 AS BIGINT) AS max_delay_s
FROM d GROUP BY day

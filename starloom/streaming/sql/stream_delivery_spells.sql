WITH paused AS (
    SELECT *, epoch_us(landed_at) - epoch_us(lag(landed_at) OVER in_feed) > 72 * 3600e6 AS after_silence
    FROM {{filed_records}}
    WINDOW in_feed AS (PARTITION BY folder_category ORDER BY landed_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY folder_category ORDER BY landed_at) AS spell
    FROM paused
)
SELECT folder_category, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM numbered
GROUP BY folder_category, spell

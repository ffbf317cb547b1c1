WITH scored AS (
    SELECT queue_id, calls, list(calls) OVER last_35 AS recent
    FROM calls_load
    WINDOW last_35 AS (PARTITION BY queue_id ORDER BY date ROWS 34 PRECEDING)
    QUALIFY count(calls) OVER last_35 = 35
), settings AS (
    SELECT *, unnest([0, 6, 13]) AS prediction_offset FROM (SELECT *, unnest([7, 14, 21]) AS window_len FROM scored)
)
SELECT queue_id, window_len, prediction_offset, count(*) AS n,
       avg(abs(prediction - calls)) AS mae, avg((prediction - calls) ** 2) AS mse,
       avg(abs(prediction - calls) / greatest(abs(calls), 2 ** -52)) AS mape
FROM (SELECT *, list_avg(recent[35 - prediction_offset - window_len:34 - prediction_offset]) AS prediction
      FROM settings)
GROUP BY ALL

-- Template: the rows of $series with the lags of $value and its rolling statistics, which end $shift rows back.
SELECT *,
       lag($value, 7) OVER by_date AS ${value}_7_day_lag,
       if(count($value) OVER last_7 = 7, avg($value) OVER last_7, NULL) AS ${value}_7_day_lag_mean,
       if(count($value) OVER last_7 = 7, stddev_samp($value) OVER last_7, NULL) AS ${value}_7_day_lag_std,
       if(count($value) OVER last_7 = 7, max($value) OVER last_7, NULL) AS ${value}_7_day_lag_max,
       if(count($value) OVER last_7 = 7, min($value) OVER last_7, NULL) AS ${value}_7_day_lag_min,
       lag($value, 14) OVER by_date AS ${value}_14_day_lag,
       if(count($value) OVER last_14 = 14, avg($value) OVER last_14, NULL) AS ${value}_14_day_lag_mean,
       if(count($value) OVER last_14 = 14, stddev_samp($value) OVER last_14, NULL) AS ${value}_14_day_lag_std,
       if(count($value) OVER last_14 = 14, max($value) OVER last_14, NULL) AS ${value}_14_day_lag_max,
       if(count($value) OVER last_14 = 14, min($value) OVER last_14, NULL) AS ${value}_14_day_lag_min,
       lag($value, 21) OVER by_date AS ${value}_21_day_lag,
       if(count($value) OVER last_21 = 21, avg($value) OVER last_21, NULL) AS ${value}_21_day_lag_mean,
       if(count($value) OVER last_21 = 21, stddev_samp($value) OVER last_21, NULL) AS ${value}_21_day_lag_std,
       if(count($value) OVER last_21 = 21, max($value) OVER last_21, NULL) AS ${value}_21_day_lag_max,
       if(count($value) OVER last_21 = 21, min($value) OVER last_21, NULL) AS ${value}_21_day_lag_min
FROM $series
WINDOW by_date AS (PARTITION BY $key ORDER BY date),
       last_7 AS (PARTITION BY $key ORDER BY date ROWS BETWEEN 6 + $shift PRECEDING AND $shift PRECEDING),
       last_14 AS (PARTITION BY $key ORDER BY date ROWS BETWEEN 13 + $shift PRECEDING AND $shift PRECEDING),
       last_21 AS (PARTITION BY $key ORDER BY date ROWS BETWEEN 20 + $shift PRECEDING AND $shift PRECEDING)

SELECT received_at::DATE AS received_date, count(*) AS records, count(*) - count(date) AS bad_dates,
       count(*) - count(calls) AS null_counts, count(*) FILTER (received_at::DATE - date >= 2) AS late,
       max(received_at::DATE - date)::INT AS max_delay_days
FROM (SELECT DISTINCT * FROM call_reports)
GROUP BY received_date

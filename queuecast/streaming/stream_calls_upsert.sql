SELECT c.* EXCLUDE (day_no), count(DISTINCT r.record_id) AS versions
FROM calls_load c JOIN call_reports r ON r.queue_id = c.queue_id AND r.date = c.date
GROUP BY ALL

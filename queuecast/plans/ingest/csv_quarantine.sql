SELECT 'calls' AS source, file_id, line_no, reason, line_text FROM call_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'reservations', file_id, line_no, reason, line_text FROM reservation_lines WHERE reason IS NOT NULL

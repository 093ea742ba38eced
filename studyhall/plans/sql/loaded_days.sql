-- The ten newest distinct days of the answer log.
SELECT DISTINCT dt FROM answer_log ORDER BY dt DESC LIMIT 10

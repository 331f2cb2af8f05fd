SELECT appended_at::DATE AS dt,
       strftime(time_bucket(INTERVAL 5 MINUTE, appended_at), '%Y%m%dT%H%M%S') AS batch,
       regexp_replace(text, '[\r\n]', ' ', 'g') AS line
FROM ({{topic_texts}})
WHERE text != ''

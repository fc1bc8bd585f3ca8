-- Accept or reject each download attempt, first failing rule wins.
SELECT attempt_id,
       reason IS NULL AS accepted, reason
FROM (
    SELECT attempt_id,
           CASE WHEN NOT starts_with(lower(coalesce(url, '')), 'http') THEN 'not_http'
                WHEN contains(lower(url), 'youtube.com') OR contains(lower(url), 'youtu.be')
                     OR contains(lower(url), 'video.example.com') THEN 'video'
                WHEN status IS NULL OR status <> 200 THEN 'http_error'
                WHEN contains(lower(coalesce(content_type, '')), 'html') THEN 'html'
                WHEN n_bytes IS NULL OR n_bytes < 10240 THEN 'too_small'
           END AS reason
    FROM fetch_attempts
)

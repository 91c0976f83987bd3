-- The requests with the day that they ask for, null if it is no date.
SELECT *,
       CASE WHEN regexp_full_match(day_param, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(day_param, '0000')
            THEN try_cast(day_param AS DATE) END AS day
FROM metric_requests

WITH entries AS (SELECT *, count(*) OVER (PARTITION BY metric, day) AS size FROM {{requested_metrics}}),
asked AS (
    SELECT request_id, day,
           CASE route WHEN '/metrics/revenue-by-category' THEN 'revenue' WHEN '/metrics/top-items' THEN 'quantity'
                      WHEN '/metrics/orders-per-hour' THEN 'orders' END AS metric,
           CASE WHEN limit_param IS NULL THEN 5
                WHEN regexp_full_match(limit_param, '-?[0-9]{1,9}') THEN try_cast(limit_param AS BIGINT) END AS cut,
           CASE WHEN metric IS NULL THEN 'not_found'
                WHEN day IS NULL OR (metric = 'quantity' AND cut IS NULL) THEN 'bad_request' END AS refusal
    FROM {{dated_requests}}
), answers AS (
    SELECT request_id, position, label, value FROM asked JOIN entries USING (metric, day)
    WHERE metric <> 'quantity' OR position <= if(cut < 0, size + cut, cut)
)
SELECT request_id, coalesce(refusal, if(position IS NULL, 'empty', 'ok')) AS status, coalesce(position, 0) AS position, label, value
FROM asked LEFT JOIN answers USING (request_id)

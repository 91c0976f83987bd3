WITH asked AS (SELECT * FROM {{dated_requests}} WHERE route = '/metrics/revenue-by-category' AND day IS NOT NULL),
menu AS (SELECT request_id, unnest(['meal', 'snack', 'drink']) AS category FROM asked),
batch AS (
    SELECT request_id, category, revenue FROM asked JOIN revenue_versions USING (day)
    WHERE updated_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id, category ORDER BY updated_at DESC, run_id DESC) = 1
), speed AS (
    SELECT request_id, dim AS category, arg_max(if(expires_at <= requested_at, 0, value), batch_id) AS value
    FROM asked JOIN counter_log USING (day)
    WHERE metric = 'revenue' AND dim IN ('meal', 'snack', 'drink') AND written_at <= requested_at
    GROUP BY request_id, dim
)
SELECT request_id, category, coalesce(batch.revenue, 0) AS batch_revenue, coalesce(speed.value, 0) AS speed_revenue,
       batch_revenue + speed_revenue AS revenue
FROM menu FULL JOIN batch USING (request_id, category) LEFT JOIN speed USING (request_id, category)

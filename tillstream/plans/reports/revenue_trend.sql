WITH daily AS (SELECT day, category, sum(amount)::BIGINT AS revenue FROM {{valid_orders}} GROUP BY day, category)
SELECT d.day, d.category, d.revenue,
       sum(if(d.day - e.day < 7, e.revenue, 0)) / 7 AS mean_7d,
       sum(if(d.day - e.day = 7, e.revenue, 0))::BIGINT AS week_before,
       (d.revenue - week_before) / nullif(week_before, 0) AS growth,
       sum(if(last_day(e.day) = last_day(d.day), e.revenue, 0))::BIGINT AS month_to_date
FROM daily d JOIN daily e ON e.category = d.category AND e.day <= d.day
GROUP BY d.day, d.category, d.revenue

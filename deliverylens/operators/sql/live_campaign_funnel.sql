-- Final state of the hourly funnel per campaign, repeats removed.
WITH i AS (SELECT DISTINCT * FROM campaign_interactions)
SELECT campaign_id, date_trunc('hour', interaction_datetime) AS window_start,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
       sum(ad_cost)::DECIMAL(28,2) AS ad_cost,
       sum(CASE WHEN event_type = 'conversion' THEN revenue END)::DECIMAL(28,2) AS revenue
FROM i GROUP BY 1, 2

WITH tickets AS (
  SELECT DISTINCT ON (ticket_id) ticket_id, driver_id, CAST(opened_datetime AS DATE) AS day
  FROM support_tickets WHERE driver_id IS NOT NULL
),
ratings AS (
  SELECT DISTINCT ON (rating_id) rating_id, driver_id, CAST(rated_at AS DATE) AS day, rating
  FROM driver_ratings WHERE driver_id IS NOT NULL AND rating IS NOT NULL
),
sides AS (
  SELECT t.ticket_id, t.driver_id,
         avg(r.rating) FILTER (WHERE r.day < t.day) AS before,
         avg(r.rating) FILTER (WHERE r.day > t.day) AS after
  FROM tickets t LEFT JOIN ratings r
    ON r.driver_id = t.driver_id AND r.day BETWEEN t.day - 30 AND t.day + 30
  GROUP BY ALL
),
per_driver AS (
  SELECT driver_id, count(*) AS complaints, count(before + after) AS compared_complaints,
         avg(before) FILTER (WHERE after IS NOT NULL) AS before,
         avg(after) FILTER (WHERE before IS NOT NULL) AS after
  FROM sides GROUP BY driver_id
)
SELECT p.driver_id, d.vehicle_type, d.region, d.driver_rating, p.complaints, p.compared_complaints,
       round(p.before, 4) AS avg_rating_before, round(p.after, 4) AS avg_rating_after,
       round(p.after - p.before, 4) AS rating_change
FROM per_driver p LEFT JOIN drivers_master d ON d.driver_id = p.driver_id

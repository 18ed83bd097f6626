-- Staged restaurants: name renamed to restaurant_name.
SELECT restaurant_id, name AS restaurant_name, category, city, average_rating,
       active_status, prep_time_min
FROM restaurants_master

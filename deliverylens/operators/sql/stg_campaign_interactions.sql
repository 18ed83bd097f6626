-- Staged interactions plus their month.
SELECT interaction_id, campaign_id, customer_id, interaction_datetime, event_type, platform,
       device_type, ad_cost, order_id, is_new_customer, revenue, session_id,
       date_trunc('month', interaction_datetime) AS interaction_month
FROM campaign_interactions

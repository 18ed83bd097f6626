-- Each interaction exactly once.
SELECT DISTINCT interaction_id, campaign_id, customer_id, interaction_datetime, event_type, platform,
       device_type, ad_cost, order_id, is_new_customer, revenue, session_id
FROM campaign_interactions

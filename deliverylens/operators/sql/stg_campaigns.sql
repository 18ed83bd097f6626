-- Staged campaigns: source columns unchanged.
SELECT campaign_id, campaign_name, start_date, end_date, campaign_type, objective, channel,
       budget, cost_model, targeting_strategy, is_active
FROM campaign_master

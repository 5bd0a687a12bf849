-- The value of each pair of a win and a lead, without the wins that have no lead.
SELECT *
FROM won_deal_value SEMI JOIN fact_lead ON converted_opportunity_id = opportunity_id

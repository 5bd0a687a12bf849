-- The predicted sales of each raw lead.
SELECT lead_id, decimal_comma(predicted_sales) AS predicted_sales FROM leads

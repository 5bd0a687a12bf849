-- The two numbers of each raw lead, or their defaults.
SELECT
    lead_id,
    coalesce(decimal_comma(predicted_sales), 0) AS predicted_sales,
    coalesce(whole_number(location_count), 1) AS location_count
FROM leads

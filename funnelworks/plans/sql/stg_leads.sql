-- Each distinct parsed lead row.
SELECT DISTINCT * REPLACE (
    short_date(form_submission_date) AS form_submission_date,
    decimal_comma(predicted_sales) AS predicted_sales,
    coalesce(parse_list(marketplaces_used), []) AS marketplaces_used,
    coalesce(parse_list(online_ordering_used), []) AS online_ordering_used,
    coalesce(parse_list(cuisine_types), []) AS cuisine_types,
    whole_number(location_count) AS location_count)
FROM leads

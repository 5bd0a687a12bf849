-- The missing and unreadable values of each leniently parsed column.
WITH audited (table_name, column_name) AS (
    SELECT 'leads', unnest([
        'predicted_sales', 'location_count', 'marketplaces_used', 'online_ordering_used',
        'cuisine_types'])
    UNION ALL
    SELECT 'expenses_advertising', 'advertising'
    UNION ALL
    SELECT 'expenses_salary_and_commissions', unnest(['outbound_sales_team', 'inbound_sales_team'])
),
cells (column_name, cell, failed) AS (
    SELECT 'predicted_sales', predicted_sales, decimal_comma(predicted_sales) IS NULL FROM leads
    UNION ALL
    SELECT 'location_count', location_count, whole_number(location_count) IS NULL FROM leads
    UNION ALL
    SELECT 'marketplaces_used', marketplaces_used, parse_list(marketplaces_used) IS NULL FROM leads
    UNION ALL
    SELECT 'online_ordering_used', online_ordering_used, parse_list(online_ordering_used) IS NULL
    FROM leads
    UNION ALL
    SELECT 'cuisine_types', cuisine_types, parse_list(cuisine_types) IS NULL FROM leads
    UNION ALL
    SELECT 'advertising', advertising, money(advertising) IS NULL FROM expenses_advertising
    UNION ALL
    SELECT 'outbound_sales_team', outbound_sales_team, money(outbound_sales_team) IS NULL
    FROM expenses_salary_and_commissions
    UNION ALL
    SELECT 'inbound_sales_team', inbound_sales_team, money(inbound_sales_team) IS NULL
    FROM expenses_salary_and_commissions
),
worst AS (
    SELECT column_name, cell AS top_unreadable, count(*) AS times
    FROM cells
    WHERE failed AND cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT
    table_name,
    column_name,
    count(failed) AS row_count,
    count(failed) - count(cell) AS missing,
    count(cell) FILTER (failed) AS unreadable,
    top_unreadable,
    coalesce(times, 0) AS top_count
FROM audited LEFT JOIN cells USING (column_name) LEFT JOIN worst USING (column_name)
GROUP BY ALL

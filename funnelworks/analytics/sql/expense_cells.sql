-- Every amount cell of the two sheets, with the team that it is spent for.
SELECT month, 'inbound' AS team, advertising AS amount FROM stg_advertising
UNION ALL
SELECT month, unnest(['inbound', 'outbound']), unnest([inbound_sales_team, outbound_sales_team])
FROM stg_compensation

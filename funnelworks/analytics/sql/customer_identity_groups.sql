-- Connected ids, by passing the least name along the links until nothing changes.
WITH RECURSIVE links (a, b) AS (
    SELECT 'lead:' || lead_id, 'opportunity:' || converted_opportunity_id FROM leads
    UNION
    SELECT 'account:' || account_id, 'opportunity:' || opportunity_id FROM opportunities
),
arcs AS (SELECT unnest([a, b]) AS node, unnest([b, a]) AS neighbor FROM links),
named (node, group_key) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM arcs WHERE node IS NOT NULL
    UNION ALL
    SELECT neighbor, min(named.group_key)
    FROM named
    JOIN arcs USING (node)
    JOIN recurring.named AS known ON known.node = neighbor
    WHERE named.group_key < known.group_key
    GROUP BY neighbor
)
SELECT
    split_part(node, ':', 1) AS node_kind, node[strpos(node, ':') + 1:] AS node_id, group_key,
    count(*) OVER (PARTITION BY group_key) AS group_size
FROM named

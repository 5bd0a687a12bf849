-- The fall in the chance to convert without each channel, by following walks until they die out.
WITH RECURSIVE journeys AS (
    SELECT
        list_concat(
            ['start'],
            list(channel_group ORDER BY touched_at, touch_id),
            [if(lead_id IN (SELECT lead_id FROM leads WHERE converted_opportunity_id IS NOT NULL),
                'conversion', 'drop')]) AS path
    FROM sourced_touches
    GROUP BY lead_id
),
hops AS (SELECT unnest(path[:-2]) AS origin, unnest(path[2:]) AS destination FROM journeys),
moves AS (
    SELECT origin, destination, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM hops
    GROUP BY origin, destination
),
channels AS (
    SELECT channel_group, count(DISTINCT lead_id) AS journeys FROM sourced_touches GROUP BY ALL
),
walks (removed, place, chance) AS (
    SELECT unnest(list_append(list(channel_group), 'nothing')), 'start', 1::DOUBLE FROM channels
    UNION ALL
    SELECT removed, destination, sum(chance * share)
    FROM walks JOIN moves ON origin = place
    WHERE place <> removed AND chance > 1e-16
    GROUP BY removed, destination
),
chances AS (
    SELECT removed, sum(if(place = 'conversion', chance, 0)) AS chance FROM walks GROUP BY removed
),
effects AS (
    SELECT
        channel_group,
        channels.journeys,
        1 - chance / (SELECT nullif(chance, 0) FROM chances WHERE removed = 'nothing')
            AS removal_effect
    FROM channels JOIN chances ON removed = channel_group
)
SELECT
    *,
    (SELECT count(*) FROM hops WHERE destination = 'conversion')
        * removal_effect / sum(removal_effect) OVER () AS attributed_conversions
FROM effects

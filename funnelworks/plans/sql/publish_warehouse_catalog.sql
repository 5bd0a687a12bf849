-- What the catalog holds after a load from each of the two opportunity extracts.
SELECT 1 AS load_no, * FROM catalog_contents(opportunities => opportunities)
UNION ALL
SELECT 2, * FROM catalog_contents(opportunities => opportunities_later)

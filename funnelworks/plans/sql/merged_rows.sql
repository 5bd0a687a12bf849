-- The rows of unchanged deals, and the newest saves of the others.
SELECT * FROM deal_rows ANTI JOIN opportunity_changes USING (opportunity_id)
UNION ALL BY NAME
SELECT * FROM newest_saves

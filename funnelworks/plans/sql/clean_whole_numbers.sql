-- The location count of each raw lead.
SELECT lead_id, whole_number(location_count) AS location_count FROM leads

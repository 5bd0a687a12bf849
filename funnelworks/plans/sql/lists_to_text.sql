-- The three lists of each raw lead as upper-case JSON.
SELECT lead_id, upper(to_json(COLUMNS(* EXCLUDE lead_id))::VARCHAR) FROM clean_list_columns

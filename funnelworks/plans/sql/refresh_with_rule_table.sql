-- The groups of the warehouse when the rule table replaces the built-in keywords.
SELECT * FROM group_totals(deal_versions => regrouped_versions)

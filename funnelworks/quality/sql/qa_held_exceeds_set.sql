-- Monthly funnel rows with more demos held than set.
SELECT * FROM funnel_monthly WHERE demos_held > demos_set

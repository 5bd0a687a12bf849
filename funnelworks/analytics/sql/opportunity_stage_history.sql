-- Which stage each deal was in, from when to when.
SELECT * EXCLUDE next_stage FROM stage_spells

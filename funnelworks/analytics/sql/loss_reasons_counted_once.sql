-- The true number and share of the reporting window's losses.
SELECT loss_reason_group, losses AS closed_lost, losses / sum(losses) OVER () AS share
FROM window_loss_reasons
WHERE is_default

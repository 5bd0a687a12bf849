-- The losses of the reporting window as published.
SELECT reason_group, loss_reason_group, closed_lost FROM window_loss_reasons WHERE is_default

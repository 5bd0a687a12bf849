-- The opportunity rows whose close date lies in a reporting window.
SELECT * FROM deal_rows JOIN report_windows ON close_date BETWEEN start_date AND end_date

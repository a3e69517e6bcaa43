-- Each referrer with the first of the yearly runs that saw them.
SELECT referrer_id, min(row_load_date_time) AS row_load_date_time
FROM {yearly_verdicts}
GROUP BY referrer_id

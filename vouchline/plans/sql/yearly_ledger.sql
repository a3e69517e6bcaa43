-- The ledger after both yearly runs, each row delivered once.
WITH made_awards AS {stored_awards}
SELECT
    md5(referrer_id || strftime(row_load_date_time, '-%Y-%m-%d %H:%M:%S.%f')) AS pk,
    referrer_id,
    credits_agg_new,
    if(year(row_load_date_time) = 2025, 0, credits_agg_old) AS credits_agg_old,
    credits,
    points_agg_new,
    if(year(row_load_date_time) = 2025, 0, points_agg_old) AS points_agg_old,
    points,
    row_load_date_time,
    1::BIGINT AS acknowledgements
FROM {ledger_of_awards}

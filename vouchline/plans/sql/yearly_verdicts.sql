-- The priced verdicts of both yearly runs, each with its run's time.
SELECT *, TIMESTAMPTZ '2025-01-01 05:00:00Z' AS row_load_date_time FROM {earlier_verdicts}
UNION ALL
SELECT *, TIMESTAMPTZ '2026-01-01 05:00:00Z' FROM {priced_verdicts}

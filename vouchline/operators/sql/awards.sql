-- The verdicts that earn points.
SELECT * FROM {priced_verdicts} WHERE points IS NOT NULL

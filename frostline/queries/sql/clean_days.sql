-- The parsed days that break no rule, with all their columns.
-- uses: judged_days
SELECT * FROM judged_days WHERE NOT out_of_range AND NOT out_of_order

-- uses: profiled_periods
SELECT symbol, fiscal_year, null_measures, null_attributes,
    (null_measures + null_attributes) / 22 AS null_share
FROM profiled_periods
WHERE null_measures + null_attributes >= 14

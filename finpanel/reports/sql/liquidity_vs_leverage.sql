-- uses: latest_periods
SELECT id, symbol, name, sector, year,
    round(COLUMNS(['current_ratio', 'debt_to_equity']), 2)::DOUBLE
FROM latest_periods
WHERE current_ratio IS NOT NULL AND debt_to_equity IS NOT NULL

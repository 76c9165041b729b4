-- uses: company_periods, latest_snapshot
SELECT 2 AS statement_number, id, name, year, 'loss; --review' AS note
FROM company_periods WHERE net_income < 0
UNION ALL
SELECT 3, id, name, year, sector FROM latest_snapshot

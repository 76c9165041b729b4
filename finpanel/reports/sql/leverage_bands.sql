-- uses: debt_risk
SELECT id, symbol, name, sector, year, debt_to_equity,
    CASE debt_flag WHEN 'High Risk' THEN 'red' WHEN 'Elevated' THEN 'amber' ELSE 'green' END AS band
FROM debt_risk

-- uses: debt_risk, health_score
SELECT d.* EXCLUDE (sector_avg_dte), h.current_ratio, h.health_score
FROM debt_risk AS d JOIN health_score AS h USING (id)

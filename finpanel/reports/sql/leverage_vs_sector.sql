-- uses: company_periods
SELECT *, debt_to_equity / nullif(sector_mean, 0) AS ratio_vs_sector
FROM (
    SELECT id, symbol, sector, year, p.debt_to_equity::DOUBLE AS debt_to_equity,
        avg(p.debt_to_equity) OVER (PARTITION BY sector) AS sector_mean
    FROM company_periods AS p
)

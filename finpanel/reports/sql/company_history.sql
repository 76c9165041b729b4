-- uses: company_periods
SELECT id, name, year, revenue, net_margin FROM company_periods WHERE symbol = 'ZENQOR'

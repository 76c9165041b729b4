-- uses: latest_periods
SELECT id, symbol, name, year,
    unnest(['gross_margin', 'net_margin', 'fcf_margin']) AS margin,
    (unnest([gross_margin, net_margin, fcf_margin]) * 100)::DOUBLE AS margin_pct
FROM latest_periods

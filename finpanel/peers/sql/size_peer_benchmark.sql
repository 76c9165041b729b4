-- uses: company_periods
WITH sized AS (
    SELECT * FROM company_periods
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fiscal_year DESC, id DESC) = 1
        AND revenue > 0 AND sector IS NOT NULL
)
SELECT own.symbol, own.sector, own.revenue, own.net_margin::DOUBLE AS net_margin,
    count(peer.symbol) AS peer_count, avg(peer.net_margin) AS peer_net_margin
FROM sized AS own
LEFT JOIN sized AS peer ON peer.sector = own.sector AND peer.symbol != own.symbol
    AND peer.revenue <= 2 * own.revenue::HUGEINT AND own.revenue <= 2 * peer.revenue::HUGEINT
GROUP BY ALL

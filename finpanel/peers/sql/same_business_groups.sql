WITH RECURSIVE links AS (
    SELECT DISTINCT one.symbol, other.symbol AS twin
    FROM financial_history AS one
    JOIN financial_history AS other USING (fiscal_year, revenue, net_income, total_assets)
    WHERE revenue > 0 AND one.symbol != other.symbol
), reachable AS (
    SELECT symbol, symbol AS reached FROM financial_history WHERE symbol IS NOT NULL
    UNION
    SELECT reachable.symbol, twin FROM reachable JOIN links ON links.symbol = reachable.reached
)
SELECT symbol, min(reached) AS group_symbol, count(DISTINCT reached) AS group_size
FROM reachable
GROUP BY symbol

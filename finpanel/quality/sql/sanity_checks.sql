-- uses: clean_panel
SELECT *, row_count = 0 AS passed FROM (
    SELECT 'negative_revenue' AS check_name, count(*) AS row_count
    FROM clean_panel WHERE revenue < 0
    UNION ALL SELECT 'negative_current_ratio', count(*)
    FROM clean_panel WHERE current_ratio < 0 OR (current_liabilities = 0 AND current_assets < 0)
    UNION ALL SELECT 'extreme_net_margin', count(*)
    FROM clean_panel WHERE abs(net_margin) > 5 OR (revenue = 0 AND net_income != 0)
)

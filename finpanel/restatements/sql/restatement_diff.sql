-- uses: stored_periods, merge_statements
SELECT *, (new_value - stored_value) / nullif(abs(stored_value), 0) AS relative_change
FROM (
    UNPIVOT (
        SELECT symbol, fiscal_year, COLUMNS(* EXCLUDE (symbol, fiscal_year))::DOUBLE
        FROM stored_periods
    ) ON COLUMNS(* EXCLUDE (symbol, fiscal_year)) INTO NAME measure VALUE stored_value
)
JOIN (
    SELECT symbol, fiscal_year, measure, max(amount) AS new_value
    FROM (
        UNPIVOT merge_statements ON COLUMNS(* EXCLUDE (symbol, fiscal_year))
        INTO NAME measure VALUE amount
    )
    GROUP BY ALL
) USING (symbol, fiscal_year, measure)
WHERE stored_value != new_value

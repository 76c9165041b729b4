-- Every value of the clean panel's 32 numeric columns, nulls included.
-- uses: clean_panel
SELECT * FROM (
    SELECT * EXCLUDE (name, sector, industry, country, currency, fiscal_year_int) FROM clean_panel
) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (symbol, fiscal_year))))

-- uses: panel_numbers
SELECT column_name, count(*) - count(number) AS null_count, null_count / count(*) AS null_share
FROM panel_numbers
GROUP BY column_name
HAVING 10 * null_count > count(*)

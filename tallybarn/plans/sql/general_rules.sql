-- The rules that can fit a row without tenant or fiscal year.
-- uses: rules
SELECT * FROM rules WHERE tenant IS NULL AND from_year IS NULL

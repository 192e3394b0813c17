-- The data lines of the hand-kept sheets, with their header (h) beside their cells (c).
SELECT d.sheet, d.line_no, d.cells AS c, header.cells AS h
FROM input_sheets d LEFT JOIN input_sheets header ON header.sheet = d.sheet AND header.line_no = 0
WHERE d.line_no <> 0

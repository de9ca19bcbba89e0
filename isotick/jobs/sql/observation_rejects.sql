-- The lines that cannot be parsed.
-- uses: checked_lines
SELECT * FROM checked_lines WHERE reason IS NOT NULL

(
SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS document
FROM history_lines
WHERE regexp_matches(line_text, '\S')
)

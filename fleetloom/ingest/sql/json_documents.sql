-- Every line, with its text as `document` if that is one JSON object.
SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS document
FROM source_lines

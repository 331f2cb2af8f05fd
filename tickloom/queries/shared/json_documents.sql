-- The rows of `texts` with `doc`: their `text` if that is strict JSON. DuckDB alone would accept
-- NaN, Infinity and trailing commas, so these are looked for outside the strings.
SELECT *,
       CASE WHEN json_valid(text) AND NOT regexp_matches(
                regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN text END AS doc
FROM texts

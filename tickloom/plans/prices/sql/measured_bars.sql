-- The corrected history with all nine measures.
WITH seen AS (SELECT 0 AS as_of, * FROM ${typed_lines})
SELECT * EXCLUDE (as_of) FROM ${measures_of_seen_lines}

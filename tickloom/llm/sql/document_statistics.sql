WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT place, start,
           string_agg(word, ' ') OVER (
               PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT place, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM split)),
covered AS (
    SELECT place, count(DISTINCT start + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY place, five) > 1), range(5) steps(step)
    GROUP BY place)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (place)

WITH chosen AS (SELECT * FROM ${timed_history} WHERE country = 'usa')
SELECT * FROM ${features_of_chosen_rows}
WHERE ts BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2005-12-31'

WITH chosen AS (SELECT * FROM ${timed_history})
SELECT * FROM ${features_of_chosen_rows}

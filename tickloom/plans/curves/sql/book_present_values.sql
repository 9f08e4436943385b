SELECT book_id, count(*) AS flows, count(value) AS priced_flows, sum(value) AS present_value,
       sum(risk) AS dv01
FROM ${priced_flows}
WHERE book_id IS NOT NULL
GROUP BY book_id

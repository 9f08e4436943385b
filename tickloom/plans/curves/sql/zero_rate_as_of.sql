WITH asked AS (
    SELECT request_id, requests.curve_id, curves.curve_date, maturity,
           requests.curve_date AS asked_date
    FROM (SELECT DISTINCT * FROM rate_requests) requests
    ASOF LEFT JOIN (SELECT DISTINCT curve_id, curve_date FROM ${usable_knots}) curves
        ON curves.curve_id = requests.curve_id AND curves.curve_date <= requests.curve_date
)
SELECT request_id, curve_date AS used_date, CAST(asked_date - curve_date AS INT) AS age_days,
       zero_rate
FROM ${rates_of_asked_points}

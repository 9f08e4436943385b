WITH asked AS (SELECT DISTINCT * FROM rate_requests)
SELECT *, CASE WHEN isfinite(amount) THEN amount * exp(-zero_rate * maturity / 365) END AS value,
       -value * maturity / 365 * 0.0001 AS risk
FROM ${rates_of_asked_points}

WITH lines AS (
    SELECT member_id, date_trunc('month', transaction_date) AS month, total_amount
    FROM raw_transactions WHERE member_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (SELECT member_id, min(month) AS cohort_month FROM lines GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS everyone FROM cohorts GROUP BY ALL)
SELECT cohort_month::DATE AS cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT member_id) AS members, sum(total_amount)::DECIMAL(20,2) AS revenue,
       ((20000 * count(DISTINCT member_id) + any_value(everyone)) // (2 * any_value(everyone)) / 100)::DECIMAL(5,2) AS retention_pct
FROM lines JOIN cohorts USING (member_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month

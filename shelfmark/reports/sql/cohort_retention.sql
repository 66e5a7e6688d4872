WITH bought AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month, coalesce(net_revenue_gbp, 0) AS revenue
    FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND invoice_date < '2024-09-01'
), members AS (
    SELECT customer_id, coalesce(any_value(acquisition_channel), 'Unknown') AS acquisition_channel,
           min(month) AS cohort_month
    FROM bought LEFT JOIN {{crm_profile}} USING (customer_id) GROUP BY customer_id
), followed AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-08-01')))::INT AS months_since
    FROM members
), months AS (
    SELECT cohort_month, acquisition_channel, months_since, count(DISTINCT followed.customer_id) AS cohort_size,
           count(DISTINCT bought.customer_id) AS active_customers, active_customers / cohort_size AS retention_rate,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue_gbp
    FROM followed LEFT JOIN bought
        ON bought.customer_id = followed.customer_id AND month = cohort_month + to_months(months_since)
    GROUP BY cohort_month, acquisition_channel, months_since
)
SELECT *, sum(revenue_gbp) OVER (PARTITION BY cohort_month, acquisition_channel ORDER BY months_since)::DOUBLE
          / cohort_size AS cumulative_revenue_per_customer
FROM months

-- A value is at or above percentile p exactly when the last position it takes is at least p * (n - 1).
WITH placed AS (
    SELECT *,
           count(*) OVER (ORDER BY total_payment_volume_usd) - 1 AS last_position,
           count(*) OVER () - 1 AS top_position
    FROM $customer_payment_history
)
SELECT * EXCLUDE (last_position, top_position, min_transaction_value_usd, max_transaction_value_usd)
         REPLACE (round(avg_days_to_approval::DECIMAL(18, 9), 2) AS avg_days_to_approval)
         RENAME (total_payment_volume_usd AS clv_usd, avg_transaction_value_usd AS atv_usd),
       CASE WHEN last_position >= 0.90 * top_position THEN 'Top 10%'
            WHEN last_position >= 0.75 * top_position THEN 'Top 25%'
            WHEN last_position >= 0.50 * top_position THEN 'Above Median'
            WHEN last_position >= 0.25 * top_position THEN 'Below Median'
            ELSE 'Bottom 25%' END AS clv_percentile_tier,
       if(installment_rate_pct >= 75, 'High Risk', if(installment_rate_pct >= 40, 'Medium Risk', 'Low Risk'))
           AS payment_risk_tier,
       total_transactions > 1 AS is_repeat_payer
FROM placed LEFT JOIN $cohort_sizes ON cohort_month = date_trunc('month', first_transaction_date)

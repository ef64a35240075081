WITH buyers AS (FROM dim_customers WHERE total_orders > 0),
cuts AS (
    SELECT [r[1 + len(r) * q // 4] FOR q IN [1, 2, 3]] AS r_cuts,
           [f[1 + len(f) * q // 4] FOR q IN [1, 2, 3]] AS f_cuts,
           [m[1 + len(m) * q // 4] FOR q IN [1, 2, 3]] AS m_cuts
    FROM (
        SELECT list_sort(list(days_since_last_order) FILTER (days_since_last_order NOTNULL)) AS r,
               list_sort(list(total_orders)) AS f, list_sort(list(lifetime_spend)) AS m
        FROM buyers)),
scores AS (
    SELECT customer_id,
           if(r_cuts[1] ISNULL, 2,
              4 - len([c FOR c IN r_cuts IF c < ifnull(days_since_last_order, 9999)]))
               AS recency_score,
           1 + len([c FOR c IN f_cuts IF c < total_orders]) AS frequency_score,
           1 + len([c FOR c IN m_cuts IF c < lifetime_spend]) AS monetary_score
    FROM buyers, cuts)
SELECT *, CASE WHEN recency_score + frequency_score + monetary_score >= 11 THEN 'CHAMPION'
               WHEN recency_score + frequency_score + monetary_score >= 8 THEN 'LOYAL'
               WHEN recency_score + frequency_score + monetary_score >= 5 THEN 'AT_RISK'
               ELSE 'HIBERNATING' END AS rfm_segment
FROM scores

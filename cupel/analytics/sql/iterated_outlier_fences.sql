WITH RECURSIVE passes(round_no, rows_in, low, high, kept) AS (
    SELECT 0, NULL::BIGINT, NULL::DECIMAL(28, 5), NULL::DECIMAL(28, 5), list(total_amount)
    FROM stg_orders
    UNION ALL
    SELECT round_no + 1, len(kept), lo, hi, [x FOR x IN kept IF x BETWEEN lo AND hi]
    FROM (
        SELECT round_no, kept, q[1] - 1.5 * (q[2] - q[1]) AS lo, q[2] + 1.5 * (q[2] - q[1]) AS hi
        FROM (
            SELECT *, list_aggregate(kept::DOUBLE[], 'quantile_cont', [0.25, 0.75])
                          ::DECIMAL(24, 4)[] AS q
            FROM passes WHERE len(kept) IS DISTINCT FROM rows_in)))
SELECT round_no, rows_in, low::DOUBLE AS low_fence, high::DOUBLE AS high_fence,
       rows_in - len(kept) AS rows_removed
FROM passes WHERE round_no > 0

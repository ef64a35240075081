SELECT 1 AS gate_no, * FROM advisory_bronze_gate
UNION ALL SELECT 2, * FROM advisory_silver_gate
UNION ALL SELECT 3, * FROM advisory_gold_gate

SELECT 'tag' AS breakdown, NULL::TEXT AS object_schema, tag_name AS label, count(*) AS assignments
FROM tag_listing GROUP BY tag_name
UNION ALL
SELECT breakdown, if(per_schema, object_schema, NULL), tag_value, count(*)
FROM tag_references
JOIN (VALUES
    ('DATA_CLASSIFICATION', 'classification', false), ('PIPELINE_LAYER', 'layer', false),
    ('QUALITY_TIER', 'quality_tier', true), ('DATA_DOMAIN', 'domain', true)
) breakdowns(tag_name, breakdown, per_schema) USING (tag_name)
WHERE object_database = 'RETAIL' AND domain = 'TABLE'
GROUP BY ALL

SELECT column_name,
       if(list_contains(list(object_schema), 'BRONZE'), 'Tagged', '-') AS bronze,
       if(list_contains(list(object_schema), 'SILVER'), 'Tagged', '-') AS silver,
       if(list_contains(list(object_schema), 'GOLD'), 'Tagged', '-') AS gold
FROM pii_inventory
WHERE column_name NOTNULL AND object_schema IN ('BRONZE', 'SILVER', 'GOLD')
GROUP BY column_name

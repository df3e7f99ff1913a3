-- The field names and JSON kinds that payloads have used.
-- uses: payload_members
SELECT name AS field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number' END AS value_kind,
       name IN ('OrderID', 'CustomerID', 'RestaurantID', 'RiderID', 'OrderDate', 'DeliveryTime',
                'OrderValue', 'DeliveryFee', 'TipAmount', 'OrderStatus') AS in_schema,
       count(*) AS record_count, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM payload_members
GROUP BY ALL

-- What each table of a freshly built mart holds.
-- uses: export_lines
WITH mart (table_name, source_table, column_names) AS (VALUES
    ('dim_customers', 'customer_csv',
     'customer_id,customer_name,customer_email,customer_phone,customer_address,registration_date'),
    ('dim_restaurants', 'restaurant_csv',
     'restaurant_id,restaurant_name,cuisine_type,restaurant_address,restaurant_rating'),
    ('dim_riders', 'rider_csv',
     'rider_id,rider_name,rider_phone,rider_vehicle_type,vehicle_id,rider_rating'),
    ('fact_orders', NULL,
     'order_id,customer_id,restaurant_id,rider_id,order_date,delivery_time,'
     || 'order_value,delivery_fee,tip_amount,order_status')
)
SELECT table_name, column_names,
       count(line_no) - count(reason) AS loaded_rows,
       count(DISTINCT try_cast(fields[1] AS BIGINT)) FILTER (reason IS NULL) AS distinct_ids,
       count(reason) AS rejected_lines
FROM mart LEFT JOIN export_lines USING (source_table)
GROUP BY ALL

-- The raw values that are too wide for their columns.
-- uses: export_lines, payload_members
WITH limits (source_table, field, column_name, allowed_width, places) AS (VALUES
    ('customer_csv', '2', 'customer_name', 255, NULL),
    ('customer_csv', '3', 'customer_email', 255, NULL),
    ('customer_csv', '4', 'customer_phone', 50, NULL),
    ('customer_csv', '5', 'customer_address', 500, NULL),
    ('restaurant_csv', '2', 'restaurant_name', 255, NULL),
    ('restaurant_csv', '3', 'cuisine_type', 100, NULL),
    ('restaurant_csv', '4', 'restaurant_address', 500, NULL),
    ('restaurant_csv', '5', 'restaurant_rating', 2, 1),
    ('rider_csv', '2', 'rider_name', 255, NULL),
    ('rider_csv', '3', 'rider_phone', 50, NULL),
    ('rider_csv', '4', 'rider_vehicle_type', 50, NULL),
    ('rider_csv', '5', 'vehicle_id', 50, NULL),
    ('rider_csv', '6', 'rider_rating', 2, 1),
    ('order_records', 'OrderValue', 'order_value', 6, 2),
    ('order_records', 'DeliveryFee', 'delivery_fee', 6, 2),
    ('order_records', 'TipAmount', 'tip_amount', 6, 2),
    ('order_records', 'OrderStatus', 'order_status', 50, NULL)
),
raw_values (source_table, source_name, source_position, field, text) AS (
    SELECT source_table, file_name, line_no, generate_subscripts(fields, 1)::VARCHAR, unnest(fields)
    FROM export_lines
    WHERE reason IS DISTINCT FROM 'bad_shape'
    UNION ALL
    SELECT 'order_records', shard_id, sequence_number, name, text FROM payload_members
)
SELECT source_table, source_name, source_position, column_name,
       length(if(
           places IS NULL,
           text,
           trunc(abs(try_cast(text AS DECIMAL(37, 12))) + if(places = 1, 0.05, 0.005))::VARCHAR
       ))::INT AS found_width,
       allowed_width
FROM raw_values JOIN limits USING (source_table, field)
WHERE found_width > allowed_width

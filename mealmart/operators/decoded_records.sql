-- Every record with its ten order columns, why it is invalid, and its place in arrival order.
-- uses: payload_members
WITH typed AS (
    SELECT *,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(text AS DECIMAL(8, 2)) END AS money,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?')
                THEN try_cast(text AS TIMESTAMP)
                WHEN regexp_full_match(
                    text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast(
                    regexp_replace(text, '(T..:..)([^:])', '\1:00\2') AS TIMESTAMPTZ)))
                WHEN whole BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(whole * 1000000) END AS moment
    FROM payload_members
    WHERE kind <> 'NULL'
),
fields AS (
    SELECT shard_id, sequence_number,
           max(whole) FILTER (name = 'OrderID') AS order_id,
           max(whole) FILTER (name = 'CustomerID') AS customer_id,
           max(whole) FILTER (name = 'RestaurantID') AS restaurant_id,
           max(whole) FILTER (name = 'RiderID') AS rider_id,
           max(moment) FILTER (name = 'OrderDate') AS order_date,
           max(try_cast(whole AS INTEGER)) FILTER (name = 'DeliveryTime') AS delivery_time,
           max(money) FILTER (name = 'OrderValue') AS order_value,
           max(money) FILTER (name = 'DeliveryFee') AS delivery_fee,
           max(money) FILTER (name = 'TipAmount') AS tip_amount,
           max(text) FILTER (name = 'OrderStatus') AS order_status,
           bool_or(CASE
               WHEN name IN ('OrderID', 'CustomerID', 'RestaurantID', 'RiderID') THEN whole IS NULL
               WHEN name = 'DeliveryTime' THEN try_cast(whole AS INTEGER) IS NULL
               WHEN name = 'OrderDate' THEN moment IS NULL
               WHEN name IN ('OrderValue', 'DeliveryFee', 'TipAmount') THEN money IS NULL
           END) AS unreadable
    FROM typed
    GROUP BY ALL
)
SELECT * EXCLUDE (unreadable),
       CASE WHEN octet_length(payload) = 0 THEN 'empty'
            WHEN try(json_type(decode(payload))) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN unreadable THEN 'unreadable_field'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN length(order_status) > 50 THEN 'status_too_long' END AS reason,
       row_number() OVER (ORDER BY arrival_ts, shard_id, sequence_number) AS arrival_no
FROM order_records LEFT JOIN fields USING (shard_id, sequence_number)

-- Every order with the version of its restaurant that was valid on its day.
-- uses: dated_restaurant_lines as restaurant_csv, exported_restaurants
WITH listed AS (
    SELECT *, file_name[:10]::DATE AS export_date,
           (restaurant_name, cuisine_type, restaurant_address, restaurant_rating, true) AS details
    FROM exported_restaurants
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id, export_date ORDER BY file_name DESC, line_no DESC) = 1
),
changes AS (
    SELECT *
    FROM (SELECT DISTINCT restaurant_id FROM listed)
    CROSS JOIN (SELECT DISTINCT export_date FROM restaurant_exports)
    LEFT JOIN listed USING (restaurant_id, export_date)
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY restaurant_id ORDER BY export_date)
),
versions AS (
    SELECT *, lead(export_date) OVER (PARTITION BY restaurant_id ORDER BY export_date) AS valid_to
    FROM changes
    QUALIFY line_no IS NOT NULL
)
SELECT orders.*, restaurant_name, cuisine_type, restaurant_address, restaurant_rating,
       export_date AS valid_from, valid_to
FROM fact_orders AS orders
LEFT JOIN versions ON orders.restaurant_id = versions.restaurant_id
    AND order_date::DATE >= export_date AND order_date::DATE < coalesce(valid_to, 'infinity')

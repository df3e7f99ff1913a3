-- The restaurants ranked by revenue, with a running share.
WITH revenues AS (
    SELECT restaurant_id, sum(order_value)::DECIMAL(18, 2) AS revenue
    FROM fact_orders
    WHERE order_status = 'Delivered' AND restaurant_id IS NOT NULL AND order_value > 0
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS revenue_rank,
       (sum(revenue) OVER ranking)::DECIMAL(18, 2) AS running_revenue,
       running_revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS running_share
FROM revenues
WINDOW ranking AS (ORDER BY revenue DESC, restaurant_id)

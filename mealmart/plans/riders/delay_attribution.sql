-- Restaurants' and riders' effects after twenty alternating steps, restaurants first.
WITH RECURSIVE sides AS (
    SELECT unnest(['restaurant', 'rider']) AS party_kind,
           unnest([restaurant_id, rider_id]) AS party_id,
           unnest([rider_id, restaurant_id]) AS partner_id,
           delivery_time, avg(delivery_time) OVER () AS overall
    FROM fact_orders
    WHERE order_status = 'Delivered' AND delivery_time > 0
      AND restaurant_id IS NOT NULL AND rider_id IS NOT NULL
),
effects (step, party_kind, party_id, effect) AS (
    SELECT DISTINCT 0, party_kind, party_id, 0::DOUBLE FROM sides WHERE party_kind = 'rider'
    UNION ALL
    SELECT step + 1, s.party_kind, s.party_id,
           sum(delivery_time - overall - effect) / (count(*) + 5)
    FROM sides s JOIN effects e ON e.party_id = s.partner_id AND e.party_kind <> s.party_kind
    WHERE step < 20
    GROUP BY step, s.party_kind, s.party_id
)
SELECT party_kind, party_id, count(*) AS deliveries, avg(delivery_time) AS mean_minutes,
       min(overall + effect) AS adjusted_minutes
FROM sides JOIN effects USING (party_kind, party_id)
WHERE step >= 19
GROUP BY ALL

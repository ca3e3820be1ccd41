-- uses: device_events
SELECT cart.device_id, cart.product_id, cart.event_time AS added_at,
    min(sale.event_time) AS recovered_at
FROM device_events cart
LEFT JOIN (FROM device_events WHERE collection = 'purchase') sale
    ON sale.device_id = cart.device_id AND sale.product_id = cart.product_id
    AND sale.event_time >= cart.event_time
WHERE cart.collection = 'cart_add' AND cart.product_id != ''
GROUP BY 1, 2, 3
HAVING recovered_at IS NULL OR recovered_at > added_at + INTERVAL 24 HOURS

-- uses: topic_events
WITH usable AS (
    FROM topic_events WHERE event_time IS NOT NULL AND device_id != '' AND product_id != ''
)
SELECT cart.msg_partition AS cart_partition, cart.msg_offset AS cart_offset,
    seen.msg_partition AS view_partition, seen.msg_offset AS view_offset,
    cart.device_id, cart.product_id, (cart.micros - seen.micros) / 1e6 AS seconds_between
FROM usable cart
LEFT JOIN (FROM usable WHERE collection = 'product_view') seen
    ON seen.device_id = cart.device_id AND seen.product_id = cart.product_id
    AND cart.micros - seen.micros BETWEEN 0 AND 1800000000
WHERE cart.collection = 'cart_add'

WITH dotted AS (
    SELECT DISTINCT ip_address, string_split(ip_address, '.')::BIGINT[] AS part
    FROM wh_fact_view
    WHERE regexp_full_match(ip_address, '\d{1,3}(\.\d{1,3}){3}')
), located AS (
    SELECT ip_address, location_id, country, city
    FROM dotted
    JOIN ip_blocks ON part[1] * 16777216 + part[2] * 65536 + part[3] * 256 + part[4]
        BETWEEN first_ip AND last_ip
    WHERE list_max(part) <= 255
    QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY last_ip - first_ip, block_id) = 1
)
SELECT view_id, ip_address, located.location_id, country, city
FROM wh_fact_view LEFT JOIN located USING (ip_address)

-- The absolute hash and the warehouse key of each raw_id of raw_ids.
-- The hash is 32-bit Murmur3 with seed 42, where each trailing byte is a signed block of its own.
WITH spelled AS (
    SELECT raw_id, coalesce(strlen(raw_id), 0) AS size, hex(encode(raw_id)) AS digits
    FROM (SELECT DISTINCT raw_id FROM raw_ids)
), split AS (
    SELECT *, [('0x' || substr(digits, 2 * i + 1, 2))::HUGEINT FOR i IN range(size)] AS b
    FROM spelled
), blocks AS (
    SELECT raw_id, size,
        [b[i + 1] + b[i + 2] * 256 + b[i + 3] * 65536 + b[i + 4] * 16777216
            FOR i IN range(0, size - size % 4, 4)]
        || [b[i + 1] + IF(b[i + 1] < 128, 0, 4294967040) FOR i IN range(size - size % 4, size)]
        AS words
    FROM split
), mixed AS (
    SELECT raw_id, xor(size, list_reduce(
        [42::HUGEINT] || [(k * 32768 + k // 131072) * 461845907 % 4294967296
            FOR k IN [word * 3432918353 % 4294967296 FOR word IN words]],
        lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296
    )) AS h0
    FROM blocks
), finished AS (
    SELECT raw_id,
        xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2,
        xor(h2, h2 // 65536) AS h3,
        regexp_extract(raw_id, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d*))[\s\v]*$', 1) AS number
    FROM mixed
)
SELECT raw_id,
    CASE WHEN raw_id IS NULL THEN 42 WHEN h3 = 2147483648 THEN -h3
        ELSE least(h3, 4294967296 - h3) END::INTEGER AS hashed,
    coalesce(
        CASE WHEN regexp_matches(number, '^[+-]?\.') THEN 0
            ELSE TRY_CAST(split_part(number, '.', 1) AS INTEGER) END,
        hashed
    ) AS key_value
FROM finished

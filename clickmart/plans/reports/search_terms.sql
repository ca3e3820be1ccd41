WITH searches AS (
    SELECT device_id,
        string_split(regexp_extract(split_part(current_url, '#', 1), '(?s)\?(.*)', 1), '&')
            AS parts,
        [part[3:] FOR part IN parts IF starts_with(part, 'q=')][1] AS raw
    FROM raw_events
    WHERE collection = 'search'
), terms AS (
    SELECT device_id,
        trim(regexp_replace(lower(TRY(url_decode(replace(raw, '+', ' ')))), ' +', ' ', 'g'), ' ')
            AS term
    FROM searches
    WHERE NOT contains(regexp_replace(raw, '%[0-9a-fA-F]{2}', '', 'g'), '%')
)
SELECT term, count(*) AS searches, count(DISTINCT nullif(device_id, '')) AS devices
FROM terms
WHERE term != ''
GROUP BY ALL

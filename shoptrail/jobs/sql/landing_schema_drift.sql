WITH $lines,
members AS (SELECT landed_at, unnest(map_entries(body::MAP(VARCHAR, JSON)), recursive := true) FROM objects)
SELECT
    key AS json_key,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS json_type,
    list_contains(string_split('$event_fields', ', '), key) AS declared,
    count(*) AS line_count,
    make_timestamp(epoch_us(min(landed_at))) AS first_landed_at,
    make_timestamp(epoch_us(max(landed_at))) AS last_landed_at
FROM members
GROUP BY 1, 2

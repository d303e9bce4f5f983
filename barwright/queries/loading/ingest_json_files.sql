WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS bar
    FROM landed_lines
    WHERE file_format = 'json'
), members AS (
    SELECT *, bar ->> 'date' AS day,
           try_cast(CASE WHEN length(day) = 10 THEN day || ' 00:00:00+00:00' ELSE day END AS TIMESTAMPTZ) AS ts,
           [CASE WHEN json_type(bar, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN bar ->> name END
            FOR name IN ['$.open', '$.high', '$.low', '$.close', '$.volume']] AS f
    FROM objects
)
SELECT ts, symbol, timeframe, f[1]::DECIMAL(18,5) AS open, f[2]::DECIMAL(18,5) AS high,
       f[3]::DECIMAL(18,5) AS low, f[4]::DECIMAL(18,5) AS close, trunc(f[5]::DOUBLE)::BIGINT AS volume
FROM members
WHERE ts IS NOT NULL AND len([x FOR x IN f IF abs(x::DOUBLE) < 1e12]) = 5
  AND regexp_full_match(day, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:\d\d)?')
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY file_id DESC, line_no DESC) = 1

WITH split AS (
    SELECT *, string_split(line, ',') AS f,
           try_cast(CASE WHEN length(f[1]) = 10 THEN f[1] || ' 00:00:00+00:00' ELSE f[1] END AS TIMESTAMPTZ) AS ts
    FROM landed_lines
    WHERE file_format = 'csv' AND regexp_full_match(
        line, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:\d\d)?(,-?\d{1,12}(\.\d+)?){5}')
)
SELECT ts, symbol, timeframe, f[2]::DECIMAL(18,5) AS open, f[3]::DECIMAL(18,5) AS high,
       f[4]::DECIMAL(18,5) AS low, f[5]::DECIMAL(18,5) AS close, split_part(f[6], '.', 1)::BIGINT AS volume
FROM split
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY file_id DESC, line_no DESC) = 1

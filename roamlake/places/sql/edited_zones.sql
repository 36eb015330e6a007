-- The zones after the last good edit line for each id.
WITH parsed AS (
    SELECT
        line_no,
        try_cast(field[1] AS BIGINT) AS zone_id,
        field[2] AS city,
        plain_decimal(field[3]) AS lat,
        plain_decimal(field[4]) AS lon
    FROM (
        SELECT line_no, [trim(part, ' ') FOR part IN split(line, ';')] AS field FROM city_edit_lines
    )
    WHERE len(field) = 4 AND regexp_full_match(field[1], '\d{1,18}') AND field[2] <> ''
),
edits AS (
    SELECT *
    FROM parsed
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY line_no = max(line_no) OVER (PARTITION BY zone_id)
)
SELECT zone_id, city, lat, lon, time_zone_of(city) AS tz, change
FROM (
    SELECT
        zone_id,
        coalesce(e.city, z.city) AS city,
        coalesce(e.lat, z.lat) AS lat,
        coalesce(e.lon, z.lon) AS lon,
        CASE
            WHEN z.lat IS NULL THEN 'added'
            WHEN e.lat <> z.lat OR e.lon <> z.lon THEN 'moved'
            WHEN e.city <> z.city THEN 'renamed'
            ELSE 'unchanged'
        END AS change
    FROM zones z
    FULL JOIN edits e USING (zone_id)
)

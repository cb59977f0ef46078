-- Kinds from the canonical payload bytes; other colours must be three whole 32-bit varints.
WITH d AS (SELECT DISTINCT topic, partition, "offset", value, timestamp FROM command_records),
h AS (SELECT *, hex(value) AS hx FROM d),
k AS (
    SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, topic,
           CASE
             WHEN topic = 'fleet.movement-commands' AND substr(hx, 1, 10) = '000000002A' AND octet_length(value) = 53 THEN
               CASE substr(hx, 11)
                 WHEN repeat('0', 96) THEN 'stop'
                 WHEN '000000000000F03F' || repeat('0', 64) || '000000000000F03F' THEN 'circle'
                 ELSE 'other_twist' END
             WHEN topic = 'fleet.background-color' AND substr(hx, 1, 10) = '000000002B'
                  AND regexp_full_match(substr(hx, 11),
                      '((([89A-F][0-9A-F]){0,3}[0-7][0-9A-F])|(([89A-F][0-9A-F]){4}0[0-9A-F])){3}') THEN
               CASE substr(hx, 11)
                 WHEN 'FE030000' THEN 'red'
                 WHEN 'F403F40300' THEN 'yellow'
                 WHEN '00FE0300' THEN 'green'
                 ELSE 'other_color' END
             ELSE 'invalid'
           END AS kind
    FROM h
)
SELECT day, topic, kind, count(*) AS records FROM k GROUP BY ALL

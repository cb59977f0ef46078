SELECT 'fleet.movement-commands' AS topic, scene, seq, key,
       '000000002A' || CASE command WHEN 'stop' THEN repeat('0', 96)
            ELSE '000000000000F03F' || repeat('0', 64) || '000000000000F03F' END AS value_hex
FROM monitored WHERE command IS NOT NULL
UNION ALL
SELECT 'fleet.background-color', scene, seq, key,
       '000000002B' || CASE color WHEN 'red' THEN 'FE030000' WHEN 'yellow' THEN 'F403F40300' ELSE '00FE0300' END
FROM monitored WHERE color IS NOT NULL

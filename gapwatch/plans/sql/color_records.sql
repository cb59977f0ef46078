SELECT scene, seq, key, 'fleet.background-color' AS topic,
       '000000002B' || CASE color WHEN 'red' THEN 'FE030000' WHEN 'yellow' THEN 'F403F40300' ELSE '00FE0300' END AS value_hex
FROM monitored WHERE color IS NOT NULL

SELECT scene, seq, key, 'fleet.movement-commands' AS topic,
       '000000002A' || CASE command WHEN 'stop' THEN repeat('0', 96)
                                    ELSE '000000000000F03F' || repeat('0', 64) || '000000000000F03F' END AS value_hex
FROM monitored WHERE command IS NOT NULL

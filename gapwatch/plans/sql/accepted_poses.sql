-- Accepted raw pose records decoded into canonical poses: five
-- little-endian float32 fields rebuilt from their bits (sign, exponent,
-- mantissa) in double precision and rounded to FLOAT.
WITH accepted AS (
    SELECT partition, "offset", timestamp, key, hex(value) AS h FROM checked WHERE reason IS NULL
),
bits AS (
    SELECT partition, "offset", timestamp, key,
        TRY_CAST('0x' || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) AS BIGINT) AS x_bits,
        TRY_CAST('0x' || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) AS BIGINT) AS y_bits,
        TRY_CAST('0x' || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2) AS BIGINT) AS theta_bits,
        TRY_CAST('0x' || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) AS BIGINT) AS linear_velocity_bits,
        TRY_CAST('0x' || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) AS BIGINT) AS angular_velocity_bits
    FROM accepted
)
SELECT CAST(partition AS BIGINT) AS scene, "offset" AS seq, timestamp AS ts, decode(key) AS key,
        CAST(CASE WHEN (x_bits // 8388608) % 256 = 255 AND x_bits % 8388608 = 0
                  THEN (CASE WHEN x_bits >= 2147483648 THEN -1 ELSE 1 END) * CAST('inf' AS DOUBLE)
                  WHEN (x_bits // 8388608) % 256 = 255 THEN CAST('nan' AS DOUBLE)
                  WHEN (x_bits // 8388608) % 256 = 0
                  THEN (CASE WHEN x_bits >= 2147483648 THEN -1 ELSE 1 END) * (x_bits % 8388608) * pow(2, -149)
                  ELSE (CASE WHEN x_bits >= 2147483648 THEN -1 ELSE 1 END) * (1 + (x_bits % 8388608) / 8388608.0)
                       * pow(2, (x_bits // 8388608) % 256 - 127) END AS FLOAT) AS x,
        CAST(CASE WHEN (y_bits // 8388608) % 256 = 255 AND y_bits % 8388608 = 0
                  THEN (CASE WHEN y_bits >= 2147483648 THEN -1 ELSE 1 END) * CAST('inf' AS DOUBLE)
                  WHEN (y_bits // 8388608) % 256 = 255 THEN CAST('nan' AS DOUBLE)
                  WHEN (y_bits // 8388608) % 256 = 0
                  THEN (CASE WHEN y_bits >= 2147483648 THEN -1 ELSE 1 END) * (y_bits % 8388608) * pow(2, -149)
                  ELSE (CASE WHEN y_bits >= 2147483648 THEN -1 ELSE 1 END) * (1 + (y_bits % 8388608) / 8388608.0)
                       * pow(2, (y_bits // 8388608) % 256 - 127) END AS FLOAT) AS y,
        CAST(CASE WHEN (theta_bits // 8388608) % 256 = 255 AND theta_bits % 8388608 = 0
                  THEN (CASE WHEN theta_bits >= 2147483648 THEN -1 ELSE 1 END) * CAST('inf' AS DOUBLE)
                  WHEN (theta_bits // 8388608) % 256 = 255 THEN CAST('nan' AS DOUBLE)
                  WHEN (theta_bits // 8388608) % 256 = 0
                  THEN (CASE WHEN theta_bits >= 2147483648 THEN -1 ELSE 1 END) * (theta_bits % 8388608) * pow(2, -149)
                  ELSE (CASE WHEN theta_bits >= 2147483648 THEN -1 ELSE 1 END) * (1 + (theta_bits % 8388608) / 8388608.0)
                       * pow(2, (theta_bits // 8388608) % 256 - 127) END AS FLOAT) AS theta,
        CAST(CASE WHEN (linear_velocity_bits // 8388608) % 256 = 255 AND linear_velocity_bits % 8388608 = 0
                  THEN (CASE WHEN linear_velocity_bits >= 2147483648 THEN -1 ELSE 1 END) * CAST('inf' AS DOUBLE)
                  WHEN (linear_velocity_bits // 8388608) % 256 = 255 THEN CAST('nan' AS DOUBLE)
                  WHEN (linear_velocity_bits // 8388608) % 256 = 0
                  THEN (CASE WHEN linear_velocity_bits >= 2147483648 THEN -1 ELSE 1 END) * (linear_velocity_bits % 8388608) * pow(2, -149)
                  ELSE (CASE WHEN linear_velocity_bits >= 2147483648 THEN -1 ELSE 1 END) * (1 + (linear_velocity_bits % 8388608) / 8388608.0)
                       * pow(2, (linear_velocity_bits // 8388608) % 256 - 127) END AS FLOAT) AS linear_velocity,
        CAST(CASE WHEN (angular_velocity_bits // 8388608) % 256 = 255 AND angular_velocity_bits % 8388608 = 0
                  THEN (CASE WHEN angular_velocity_bits >= 2147483648 THEN -1 ELSE 1 END) * CAST('inf' AS DOUBLE)
                  WHEN (angular_velocity_bits // 8388608) % 256 = 255 THEN CAST('nan' AS DOUBLE)
                  WHEN (angular_velocity_bits // 8388608) % 256 = 0
                  THEN (CASE WHEN angular_velocity_bits >= 2147483648 THEN -1 ELSE 1 END) * (angular_velocity_bits % 8388608) * pow(2, -149)
                  ELSE (CASE WHEN angular_velocity_bits >= 2147483648 THEN -1 ELSE 1 END) * (1 + (angular_velocity_bits % 8388608) / 8388608.0)
                       * pow(2, (angular_velocity_bits // 8388608) % 256 - 127) END AS FLOAT) AS angular_velocity
FROM bits

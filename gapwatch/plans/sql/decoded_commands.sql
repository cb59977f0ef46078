-- Command records decoded with string and bit arithmetic: twists as six
-- little-endian doubles rebuilt from their 64-bit patterns, colours as
-- exactly three Avro zigzag varints matched by a pattern and summed.
WITH d AS (SELECT DISTINCT topic, partition, "offset", key, value FROM command_records),
h AS (
    SELECT *, hex(value) AS h,
           topic = 'fleet.movement-commands' AND value IS NOT NULL AND octet_length(value) = 53
               AND substr(hex(value), 1, 10) = '000000002A' AS is_twist,
           topic = 'fleet.background-color' AND value IS NOT NULL AND octet_length(value) >= 5
               AND substr(hex(value), 1, 10) = '000000002B'
               AND regexp_full_match(substr(hex(value), 11), '((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))') AS is_color
    FROM d
),
b AS (
    SELECT *,
           TRY_CAST('0x' || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) AS UBIGINT) AS b_linear_x,
           TRY_CAST('0x' || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2) AS UBIGINT) AS b_linear_y,
           TRY_CAST('0x' || substr(h, 57, 2) || substr(h, 55, 2) || substr(h, 53, 2) || substr(h, 51, 2) || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) AS UBIGINT) AS b_linear_z,
           TRY_CAST('0x' || substr(h, 73, 2) || substr(h, 71, 2) || substr(h, 69, 2) || substr(h, 67, 2) || substr(h, 65, 2) || substr(h, 63, 2) || substr(h, 61, 2) || substr(h, 59, 2) AS UBIGINT) AS b_angular_x,
           TRY_CAST('0x' || substr(h, 89, 2) || substr(h, 87, 2) || substr(h, 85, 2) || substr(h, 83, 2) || substr(h, 81, 2) || substr(h, 79, 2) || substr(h, 77, 2) || substr(h, 75, 2) AS UBIGINT) AS b_angular_y,
           TRY_CAST('0x' || substr(h, 105, 2) || substr(h, 103, 2) || substr(h, 101, 2) || substr(h, 99, 2) || substr(h, 97, 2) || substr(h, 95, 2) || substr(h, 93, 2) || substr(h, 91, 2) AS UBIGINT) AS b_angular_z,
           regexp_extract(substr(h, 11), '^((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))$', 1) AS g1,
           regexp_extract(substr(h, 11), '^((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))$', 2) AS g2,
           regexp_extract(substr(h, 11), '^((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))((?:(?:[89A-F][0-9A-F]){0,3}[0-7][0-9A-F]|(?:[89A-F][0-9A-F]){4}0[0-9A-F]))$', 3) AS g3
    FROM h
),
v AS (
    SELECT topic, partition, "offset", TRY(decode(key)) AS key, coalesce(is_twist, false) AS is_twist,
           coalesce(is_color, false) AS is_color,
           CASE WHEN is_twist THEN CASE WHEN ((b_linear_x >> 52) & 2047) = 2047 AND (b_linear_x & 4503599627370495) = 0 THEN (CASE WHEN (b_linear_x >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST('inf' AS DOUBLE) WHEN ((b_linear_x >> 52) & 2047) = 2047 THEN CAST('nan' AS DOUBLE) WHEN ((b_linear_x >> 52) & 2047) = 0 THEN (CASE WHEN (b_linear_x >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST((b_linear_x & 4503599627370495) AS DOUBLE) * pow(2, -1074) ELSE (CASE WHEN (b_linear_x >> 63) = 1 THEN -1.0 ELSE 1.0 END) * (1 + CAST((b_linear_x & 4503599627370495) AS DOUBLE) / 4503599627370496.0) * pow(2, CAST(((b_linear_x >> 52) & 2047) AS INTEGER) - 1023) END END AS linear_x, CASE WHEN is_twist THEN CASE WHEN ((b_linear_y >> 52) & 2047) = 2047 AND (b_linear_y & 4503599627370495) = 0 THEN (CASE WHEN (b_linear_y >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST('inf' AS DOUBLE) WHEN ((b_linear_y >> 52) & 2047) = 2047 THEN CAST('nan' AS DOUBLE) WHEN ((b_linear_y >> 52) & 2047) = 0 THEN (CASE WHEN (b_linear_y >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST((b_linear_y & 4503599627370495) AS DOUBLE) * pow(2, -1074) ELSE (CASE WHEN (b_linear_y >> 63) = 1 THEN -1.0 ELSE 1.0 END) * (1 + CAST((b_linear_y & 4503599627370495) AS DOUBLE) / 4503599627370496.0) * pow(2, CAST(((b_linear_y >> 52) & 2047) AS INTEGER) - 1023) END END AS linear_y, CASE WHEN is_twist THEN CASE WHEN ((b_linear_z >> 52) & 2047) = 2047 AND (b_linear_z & 4503599627370495) = 0 THEN (CASE WHEN (b_linear_z >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST('inf' AS DOUBLE) WHEN ((b_linear_z >> 52) & 2047) = 2047 THEN CAST('nan' AS DOUBLE) WHEN ((b_linear_z >> 52) & 2047) = 0 THEN (CASE WHEN (b_linear_z >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST((b_linear_z & 4503599627370495) AS DOUBLE) * pow(2, -1074) ELSE (CASE WHEN (b_linear_z >> 63) = 1 THEN -1.0 ELSE 1.0 END) * (1 + CAST((b_linear_z & 4503599627370495) AS DOUBLE) / 4503599627370496.0) * pow(2, CAST(((b_linear_z >> 52) & 2047) AS INTEGER) - 1023) END END AS linear_z, CASE WHEN is_twist THEN CASE WHEN ((b_angular_x >> 52) & 2047) = 2047 AND (b_angular_x & 4503599627370495) = 0 THEN (CASE WHEN (b_angular_x >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST('inf' AS DOUBLE) WHEN ((b_angular_x >> 52) & 2047) = 2047 THEN CAST('nan' AS DOUBLE) WHEN ((b_angular_x >> 52) & 2047) = 0 THEN (CASE WHEN (b_angular_x >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST((b_angular_x & 4503599627370495) AS DOUBLE) * pow(2, -1074) ELSE (CASE WHEN (b_angular_x >> 63) = 1 THEN -1.0 ELSE 1.0 END) * (1 + CAST((b_angular_x & 4503599627370495) AS DOUBLE) / 4503599627370496.0) * pow(2, CAST(((b_angular_x >> 52) & 2047) AS INTEGER) - 1023) END END AS angular_x, CASE WHEN is_twist THEN CASE WHEN ((b_angular_y >> 52) & 2047) = 2047 AND (b_angular_y & 4503599627370495) = 0 THEN (CASE WHEN (b_angular_y >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST('inf' AS DOUBLE) WHEN ((b_angular_y >> 52) & 2047) = 2047 THEN CAST('nan' AS DOUBLE) WHEN ((b_angular_y >> 52) & 2047) = 0 THEN (CASE WHEN (b_angular_y >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST((b_angular_y & 4503599627370495) AS DOUBLE) * pow(2, -1074) ELSE (CASE WHEN (b_angular_y >> 63) = 1 THEN -1.0 ELSE 1.0 END) * (1 + CAST((b_angular_y & 4503599627370495) AS DOUBLE) / 4503599627370496.0) * pow(2, CAST(((b_angular_y >> 52) & 2047) AS INTEGER) - 1023) END END AS angular_y, CASE WHEN is_twist THEN CASE WHEN ((b_angular_z >> 52) & 2047) = 2047 AND (b_angular_z & 4503599627370495) = 0 THEN (CASE WHEN (b_angular_z >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST('inf' AS DOUBLE) WHEN ((b_angular_z >> 52) & 2047) = 2047 THEN CAST('nan' AS DOUBLE) WHEN ((b_angular_z >> 52) & 2047) = 0 THEN (CASE WHEN (b_angular_z >> 63) = 1 THEN -1.0 ELSE 1.0 END) * CAST((b_angular_z & 4503599627370495) AS DOUBLE) * pow(2, -1074) ELSE (CASE WHEN (b_angular_z >> 63) = 1 THEN -1.0 ELSE 1.0 END) * (1 + CAST((b_angular_z & 4503599627370495) AS DOUBLE) / 4503599627370496.0) * pow(2, CAST(((b_angular_z >> 52) & 2047) AS INTEGER) - 1023) END END AS angular_z,
           CASE WHEN is_color THEN CAST(xor((CASE WHEN length(g1) > 0 THEN (TRY_CAST('0x' || substr(g1, 1, 2) AS BIGINT) & 127) << 0 ELSE 0 END + CASE WHEN length(g1) > 2 THEN (TRY_CAST('0x' || substr(g1, 3, 2) AS BIGINT) & 127) << 7 ELSE 0 END + CASE WHEN length(g1) > 4 THEN (TRY_CAST('0x' || substr(g1, 5, 2) AS BIGINT) & 127) << 14 ELSE 0 END + CASE WHEN length(g1) > 6 THEN (TRY_CAST('0x' || substr(g1, 7, 2) AS BIGINT) & 127) << 21 ELSE 0 END + CASE WHEN length(g1) > 8 THEN (TRY_CAST('0x' || substr(g1, 9, 2) AS BIGINT) & 127) << 28 ELSE 0 END) >> 1, -((CASE WHEN length(g1) > 0 THEN (TRY_CAST('0x' || substr(g1, 1, 2) AS BIGINT) & 127) << 0 ELSE 0 END + CASE WHEN length(g1) > 2 THEN (TRY_CAST('0x' || substr(g1, 3, 2) AS BIGINT) & 127) << 7 ELSE 0 END + CASE WHEN length(g1) > 4 THEN (TRY_CAST('0x' || substr(g1, 5, 2) AS BIGINT) & 127) << 14 ELSE 0 END + CASE WHEN length(g1) > 6 THEN (TRY_CAST('0x' || substr(g1, 7, 2) AS BIGINT) & 127) << 21 ELSE 0 END + CASE WHEN length(g1) > 8 THEN (TRY_CAST('0x' || substr(g1, 9, 2) AS BIGINT) & 127) << 28 ELSE 0 END) & 1)) AS INTEGER) END AS r,
           CASE WHEN is_color THEN CAST(xor((CASE WHEN length(g2) > 0 THEN (TRY_CAST('0x' || substr(g2, 1, 2) AS BIGINT) & 127) << 0 ELSE 0 END + CASE WHEN length(g2) > 2 THEN (TRY_CAST('0x' || substr(g2, 3, 2) AS BIGINT) & 127) << 7 ELSE 0 END + CASE WHEN length(g2) > 4 THEN (TRY_CAST('0x' || substr(g2, 5, 2) AS BIGINT) & 127) << 14 ELSE 0 END + CASE WHEN length(g2) > 6 THEN (TRY_CAST('0x' || substr(g2, 7, 2) AS BIGINT) & 127) << 21 ELSE 0 END + CASE WHEN length(g2) > 8 THEN (TRY_CAST('0x' || substr(g2, 9, 2) AS BIGINT) & 127) << 28 ELSE 0 END) >> 1, -((CASE WHEN length(g2) > 0 THEN (TRY_CAST('0x' || substr(g2, 1, 2) AS BIGINT) & 127) << 0 ELSE 0 END + CASE WHEN length(g2) > 2 THEN (TRY_CAST('0x' || substr(g2, 3, 2) AS BIGINT) & 127) << 7 ELSE 0 END + CASE WHEN length(g2) > 4 THEN (TRY_CAST('0x' || substr(g2, 5, 2) AS BIGINT) & 127) << 14 ELSE 0 END + CASE WHEN length(g2) > 6 THEN (TRY_CAST('0x' || substr(g2, 7, 2) AS BIGINT) & 127) << 21 ELSE 0 END + CASE WHEN length(g2) > 8 THEN (TRY_CAST('0x' || substr(g2, 9, 2) AS BIGINT) & 127) << 28 ELSE 0 END) & 1)) AS INTEGER) END AS g,
           CASE WHEN is_color THEN CAST(xor((CASE WHEN length(g3) > 0 THEN (TRY_CAST('0x' || substr(g3, 1, 2) AS BIGINT) & 127) << 0 ELSE 0 END + CASE WHEN length(g3) > 2 THEN (TRY_CAST('0x' || substr(g3, 3, 2) AS BIGINT) & 127) << 7 ELSE 0 END + CASE WHEN length(g3) > 4 THEN (TRY_CAST('0x' || substr(g3, 5, 2) AS BIGINT) & 127) << 14 ELSE 0 END + CASE WHEN length(g3) > 6 THEN (TRY_CAST('0x' || substr(g3, 7, 2) AS BIGINT) & 127) << 21 ELSE 0 END + CASE WHEN length(g3) > 8 THEN (TRY_CAST('0x' || substr(g3, 9, 2) AS BIGINT) & 127) << 28 ELSE 0 END) >> 1, -((CASE WHEN length(g3) > 0 THEN (TRY_CAST('0x' || substr(g3, 1, 2) AS BIGINT) & 127) << 0 ELSE 0 END + CASE WHEN length(g3) > 2 THEN (TRY_CAST('0x' || substr(g3, 3, 2) AS BIGINT) & 127) << 7 ELSE 0 END + CASE WHEN length(g3) > 4 THEN (TRY_CAST('0x' || substr(g3, 5, 2) AS BIGINT) & 127) << 14 ELSE 0 END + CASE WHEN length(g3) > 6 THEN (TRY_CAST('0x' || substr(g3, 7, 2) AS BIGINT) & 127) << 21 ELSE 0 END + CASE WHEN length(g3) > 8 THEN (TRY_CAST('0x' || substr(g3, 9, 2) AS BIGINT) & 127) << 28 ELSE 0 END) & 1)) AS INTEGER) END AS b
    FROM b
)
SELECT topic, partition, "offset", key,
       CASE WHEN is_twist AND linear_x = 0 AND linear_y = 0 AND linear_z = 0 AND angular_x = 0 AND angular_y = 0 AND angular_z = 0 THEN 'stop'
            WHEN is_twist AND linear_x = 1 AND linear_y = 0 AND linear_z = 0 AND angular_x = 0 AND angular_y = 0 AND angular_z = 1 THEN 'circle'
            WHEN is_twist THEN 'other_twist'
            WHEN is_color AND r = 255 AND g = 0 AND b = 0 THEN 'red'
            WHEN is_color AND r = 250 AND g = 250 AND b = 0 THEN 'yellow'
            WHEN is_color AND r = 0 AND g = 255 AND b = 0 THEN 'green'
            WHEN is_color THEN 'other_color'
            ELSE 'invalid' END AS kind,
       r, g, b, linear_x, linear_y, linear_z, angular_x, angular_y, angular_z
FROM v

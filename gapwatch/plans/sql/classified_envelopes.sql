-- Pose envelopes classified with DuckDB's JSON functions: position when all
-- five pose fields are numbers or numeric strings, else velocity when linear
-- and angular x, y, z are, else rejected; metadata and a payload object required.
WITH d AS (SELECT DISTINCT partition, "offset", key, value FROM pose_messages),
j AS (
    SELECT partition, "offset", TRY(decode(key)) AS key,
           CASE WHEN coalesce(TRY(json_valid(TRY(decode(value)))), false) THEN TRY(decode(value)) END AS v
    FROM d
),
f AS (
    SELECT partition, "offset", key, v,
           coalesce(v IS NOT NULL AND (json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'OBJECT' AND json_type(v, '$.metadata') = 'OBJECT' AND json_extract_string(v, '$.metadata.mapping') IS NOT NULL AND json_extract_string(v, '$.metadata.source') IS NOT NULL AND json_extract_string(v, '$.metadata.type') IS NOT NULL), false) AS meta_ok,
           CASE WHEN json_type(v, '$.payload.x') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.x') AS DOUBLE) END AS p_x,
           CASE WHEN json_type(v, '$.payload.y') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.y') AS DOUBLE) END AS p_y,
           CASE WHEN json_type(v, '$.payload.theta') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.theta') AS DOUBLE) END AS p_theta,
           CASE WHEN json_type(v, '$.payload.linear_velocity') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.linear_velocity') AS DOUBLE) END AS p_linear_velocity,
           CASE WHEN json_type(v, '$.payload.angular_velocity') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.angular_velocity') AS DOUBLE) END AS p_angular_velocity,
           CASE WHEN json_type(v, '$.payload.linear.x') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.linear.x') AS DOUBLE) END AS v_linear_x,
           CASE WHEN json_type(v, '$.payload.linear.y') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.linear.y') AS DOUBLE) END AS v_linear_y,
           CASE WHEN json_type(v, '$.payload.linear.z') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.linear.z') AS DOUBLE) END AS v_linear_z,
           CASE WHEN json_type(v, '$.payload.angular.x') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.angular.x') AS DOUBLE) END AS v_angular_x,
           CASE WHEN json_type(v, '$.payload.angular.y') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.angular.y') AS DOUBLE) END AS v_angular_y,
           CASE WHEN json_type(v, '$.payload.angular.z') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(v, '$.payload.angular.z') AS DOUBLE) END AS v_angular_z
    FROM j
),
k AS (
    SELECT *,
           CASE WHEN meta_ok AND p_x IS NOT NULL AND p_y IS NOT NULL AND p_theta IS NOT NULL AND p_linear_velocity IS NOT NULL AND p_angular_velocity IS NOT NULL THEN 'position'
                WHEN meta_ok AND v_linear_x IS NOT NULL AND v_linear_y IS NOT NULL AND v_linear_z IS NOT NULL AND v_angular_x IS NOT NULL AND v_angular_y IS NOT NULL AND v_angular_z IS NOT NULL THEN 'velocity'
                ELSE 'rejected' END AS kind
    FROM f
)
SELECT partition, "offset", key, kind,
       CASE WHEN kind <> 'rejected' THEN json_extract_string(v, '$.metadata.mapping') END AS mapping,
       CASE WHEN kind <> 'rejected' THEN json_extract_string(v, '$.metadata.source') END AS source,
       CASE WHEN kind <> 'rejected' THEN json_extract_string(v, '$.metadata.type') END AS type,
       CASE WHEN kind = 'position' THEN p_x END AS x, CASE WHEN kind = 'position' THEN p_y END AS y, CASE WHEN kind = 'position' THEN p_theta END AS theta, CASE WHEN kind = 'position' THEN p_linear_velocity END AS linear_velocity, CASE WHEN kind = 'position' THEN p_angular_velocity END AS angular_velocity,
       CASE WHEN kind = 'velocity' THEN v_linear_x END AS linear_x, CASE WHEN kind = 'velocity' THEN v_linear_y END AS linear_y, CASE WHEN kind = 'velocity' THEN v_linear_z END AS linear_z, CASE WHEN kind = 'velocity' THEN v_angular_x END AS angular_x, CASE WHEN kind = 'velocity' THEN v_angular_y END AS angular_y, CASE WHEN kind = 'velocity' THEN v_angular_z END AS angular_z
FROM k

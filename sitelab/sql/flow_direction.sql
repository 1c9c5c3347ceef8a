-- Plane through the latest water level of every well per site and quarter: gradient and direction of flow.
WITH {{_positions}}, readings AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, measurement_date,
           TRY_CAST(trim(param_value) AS DOUBLE) AS depth
    FROM location_reading
    WHERE upper(rtrim(param_code)) = 'DTW' AND regexp_full_match(trim(param_value), '[+-]?[0-9]+(\.[0-9]+)?')
), gaugings AS (
    SELECT facility_id, sys_loc_code, CAST(measurement_date AS DATE) AS gauging_date, depth AS depth_to_water
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY facility_id, sys_loc_code, CAST(measurement_date AS DATE)
                               ORDER BY measurement_date DESC, depth) = 1
), surveys AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, CAST(survey_date AS DATE) AS day, elevation
    FROM vertical_elevation
    WHERE upper(rtrim(elev_reference_type_code)) = 'TOC' AND elevation IS NOT NULL
), placed AS (
    SELECT g.*, s.elevation AS toc_elevation
    FROM gaugings g
    LEFT JOIN surveys s ON s.facility_id = g.facility_id AND s.sys_loc_code = g.sys_loc_code
    QUALIFY row_number() OVER (
        PARTITION BY g.facility_id, g.sys_loc_code, g.gauging_date
        ORDER BY s.day <= g.gauging_date DESC, abs(s.day - g.gauging_date), s.elevation DESC) = 1
), wells AS (
    SELECT g.facility_id, CAST(date_trunc('quarter', g.gauging_date) AS DATE) AS quarter_start, p.x, p.y,
           g.toc_elevation - g.depth_to_water AS z
    FROM placed g
    JOIN pos p ON p.facility_id = g.facility_id AND p.sys_loc_code = g.sys_loc_code
    WHERE g.toc_elevation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g.facility_id, g.sys_loc_code, date_trunc('quarter', g.gauging_date)
                               ORDER BY g.gauging_date DESC) = 1
), apart AS (
    SELECT facility_id, quarter_start, count(*) OVER q AS wells, x - avg(x) OVER q AS x, y - avg(y) OVER q AS y,
           z - avg(z) OVER q AS z
    FROM wells WINDOW q AS (PARTITION BY facility_id, quarter_start)
), sums AS (
    SELECT facility_id, quarter_start, wells, sum(x * x) AS xx, sum(y * y) AS yy, sum(x * y) AS xy, sum(x * z) AS xz,
           sum(y * z) AS yz
    FROM apart GROUP BY ALL
), planes AS (
    SELECT *, (xz * yy - yz * xy) / (xx * yy - xy * xy) AS b, (yz * xx - xz * xy) / (xx * yy - xy * xy) AS c,
           wells >= 3 AND xx * yy - xy * xy > 1e-10 * xx * yy AS fits
    FROM sums
)
SELECT facility_id, quarter_start, wells, CASE WHEN fits THEN sqrt(b * b + c * c) END AS gradient,
       CASE WHEN fits AND b * b + c * c > 0
            THEN degrees(atan2(-b, -c)) + CASE WHEN atan2(-b, -c) < 0 THEN 360 ELSE 0 END END AS direction_deg
FROM planes

-- Top-of-casing elevation in force minus depth to water, per well and gauging day of every site.
WITH readings AS (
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
)
SELECT facility_id, sys_loc_code, gauging_date, depth_to_water, toc_elevation,
       toc_elevation - depth_to_water AS gw_elevation
FROM placed

-- Latest groundwater values within 1,000 feet of every grid point, weighted by the inverse square of their distance.
WITH {{_current_results}}, {{_all_results}}, {{_positions}}, wells AS (
    SELECT r.facility_id, r.cas_rn, p.x, p.y, r.default_unit AS unit,
           r.report_value * CASE WHEN r.unit = lower(trim(r.default_unit)) THEN 1.0
               WHEN (r.unit, lower(trim(r.default_unit))) IN (('mg/l', 'ug/l'), ('mg/kg', 'ug/kg')) THEN 1000.0
               WHEN (r.unit, lower(trim(r.default_unit))) IN (('ug/l', 'mg/l'), ('ug/kg', 'mg/kg')) THEN 0.001 END AS c,
           r.sample_date, r.sys_loc_code
    FROM res r
    JOIN pos p ON p.facility_id = r.facility_id AND p.sys_loc_code = r.sys_loc_code
    WHERE r.sample_type_code = 'N' AND r.matrix_code = 'WG' AND r.fraction = 'T'
), latest AS (
    SELECT * FROM wells WHERE c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id, sys_loc_code, cas_rn ORDER BY sample_date DESC, c DESC) = 1
), points AS (
    SELECT *, sqrt((x - grid_x) * (x - grid_x) + (y - grid_y) * (y - grid_y)) AS feet
    FROM (SELECT *, unnest(range(CAST(floor(x / 250) AS BIGINT) - 4, CAST(floor(x / 250) AS BIGINT) + 6)) * 250 AS grid_x FROM latest)
    CROSS JOIN LATERAL (SELECT unnest(range(CAST(floor(y / 250) AS BIGINT) - 4, CAST(floor(y / 250) AS BIGINT) + 6)) * 250 AS grid_y)
)
SELECT facility_id, cas_rn, grid_x, grid_y, count(*) AS wells, min(feet) AS nearest_ft,
       coalesce(avg(c) FILTER (feet = 0),
                sum(c / (feet * feet)) FILTER (feet > 0) / sum(1 / (feet * feet)) FILTER (feet > 0)) AS value, max(unit) AS unit
FROM points WHERE feet <= 1000
GROUP BY facility_id, cas_rn, grid_x, grid_y

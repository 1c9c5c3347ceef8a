-- Sampled locations of site 14's task GWM-2015Q2 groundwater samples, each with one lat/long coordinate.
WITH locs AS (
    SELECT DISTINCT upper(rtrim(l.sys_loc_code)) AS sys_loc_code, l.loc_name, upper(rtrim(l.loc_type)) AS loc_type,
           l.facility_id
    FROM field_sample s
    JOIN sampling_location l ON l.facility_id = s.facility_id AND upper(rtrim(l.sys_loc_code)) = upper(rtrim(s.sys_loc_code))
    WHERE s.facility_id = 14 AND upper(rtrim(s.task_code)) = 'GWM-2015Q2' AND upper(rtrim(s.matrix_code)) = 'WG'
), c AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, x_coord, y_coord FROM location_coord
    WHERE upper(rtrim(coord_type_code)) = 'LAT LONG'
    QUALIFY row_number() OVER (PARTITION BY facility_id, upper(rtrim(sys_loc_code))
                               ORDER BY upper(rtrim(identifier)) NULLS LAST, upper(rtrim(coord_type_code)) NULLS LAST,
                                        x_coord NULLS LAST, y_coord NULLS LAST) = 1
)
SELECT l.sys_loc_code, l.loc_name, l.loc_type, c.x_coord, c.y_coord
FROM locs l LEFT JOIN c ON c.facility_id = l.facility_id AND c.sys_loc_code = l.sys_loc_code

-- One state-plane (SP) coordinate for every location of every site.
WITH c AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, x_coord, y_coord
    FROM location_coord
    WHERE upper(rtrim(coord_type_code)) = 'SP'
    QUALIFY row_number() OVER (PARTITION BY facility_id, upper(rtrim(sys_loc_code))
                               ORDER BY upper(rtrim(identifier)) NULLS LAST, x_coord NULLS LAST, y_coord NULLS LAST) = 1
)
SELECT l.facility_id, upper(rtrim(l.sys_loc_code)) AS sys_loc_code, c.x_coord, c.y_coord
FROM sampling_location l
LEFT JOIN c ON c.facility_id = l.facility_id AND c.sys_loc_code = upper(rtrim(l.sys_loc_code))

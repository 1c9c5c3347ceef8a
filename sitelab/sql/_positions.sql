-- Shared fragment: one state-plane position per location, where both coordinates are plain numbers.
pos AS (
    SELECT facility_id, sys_loc_code, TRY_CAST(trim(x_coord) AS DOUBLE) AS x, TRY_CAST(trim(y_coord) AS DOUBLE) AS y
    FROM (
        SELECT l.facility_id, upper(rtrim(l.sys_loc_code)) AS sys_loc_code, c.x_coord, c.y_coord
        FROM sampling_location l
        JOIN location_coord c ON c.facility_id = l.facility_id AND upper(rtrim(c.sys_loc_code)) = upper(rtrim(l.sys_loc_code))
        WHERE upper(rtrim(c.coord_type_code)) = 'SP'
        QUALIFY row_number() OVER (PARTITION BY l.facility_id, l.sys_loc_code ORDER BY upper(rtrim(c.identifier)) NULLS LAST,
                                   c.x_coord NULLS LAST, c.y_coord NULLS LAST) = 1)
    WHERE regexp_full_match(trim(x_coord), '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(trim(y_coord), '[+-]?[0-9]+(\.[0-9]+)?')
)

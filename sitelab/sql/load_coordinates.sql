-- The coordinate table with codes normalised, every delivered row kept.
SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, upper(rtrim(coord_type_code)) AS coord_type_code,
       upper(rtrim(identifier)) AS identifier, x_coord, y_coord, coord_date
FROM location_coord

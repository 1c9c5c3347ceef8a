-- The location reading table with codes and not-measured markers normalised.
SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, upper(rtrim(param_code)) AS param_code, param_desc,
       measurement_date,
       CASE WHEN upper(trim(param_value)) IN ('NM', '--') THEN upper(trim(param_value)) ELSE param_value END AS param_value,
       param_unit, measurement_method
FROM location_reading

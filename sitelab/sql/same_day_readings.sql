-- Every sample with the field readings taken at its location on the same calendar day.
SELECT s.sample_id, upper(rtrim(r.sys_loc_code)) AS sys_loc_code, upper(rtrim(r.param_code)) AS param_code,
       r.measurement_date, r.param_value
FROM field_sample s
JOIN location_reading r
  ON r.facility_id = s.facility_id AND upper(rtrim(r.sys_loc_code)) = upper(rtrim(s.sys_loc_code))
 AND CAST(r.measurement_date AS DATE) = CAST(s.sample_date AS DATE)

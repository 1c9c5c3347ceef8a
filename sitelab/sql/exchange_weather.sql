-- Weather and air temperature of site 14's task GWM-2015Q2 groundwater samples.
SELECT upper(rtrim(s.sys_sample_code)) AS sys_sample_code, s.sample_date, upper(rtrim(r.param_code)) AS param_code,
       r.param_value
FROM field_sample s
JOIN sample_reading r ON r.facility_id = s.facility_id AND r.sample_id = s.sample_id
WHERE s.facility_id = 14 AND upper(rtrim(s.task_code)) = 'GWM-2015Q2' AND upper(rtrim(s.matrix_code)) = 'WG'
  AND upper(rtrim(r.param_code)) IN ('WEATHER', 'AIR_TEMP')

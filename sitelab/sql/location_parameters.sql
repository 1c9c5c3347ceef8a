-- Depth to water and pH read at site 14's plume groundwater sample locations (type N) on the sampling day, 2010-2012.
WITH samples AS (
    SELECT DISTINCT s.facility_id, a.subfacility_name, upper(rtrim(s.sys_sample_code)) AS sys_sample_code, s.sample_name,
           upper(rtrim(s.sample_type_code)) AS sample_type_code, upper(rtrim(s.sys_loc_code)) AS sys_loc_code,
           upper(rtrim(s.task_code)) AS task_code, upper(rtrim(s.sample_source)) AS sample_source, s.sample_date
    FROM field_sample s
    JOIN sampling_location l ON l.facility_id = s.facility_id AND upper(rtrim(l.sys_loc_code)) = upper(rtrim(s.sys_loc_code))
    JOIN site_area a ON a.facility_id = l.facility_id AND upper(rtrim(a.subfacility_code)) = upper(rtrim(l.subfacility_code))
    WHERE s.facility_id = 14 AND upper(rtrim(s.sample_type_code)) = 'N' AND upper(rtrim(s.matrix_code)) = 'WG'
      AND s.sample_date >= TIMESTAMP '2010-01-01 00:00:00' AND s.sample_date <= TIMESTAMP '2013-01-01 00:00:00'
      AND list_contains(list_transform(l.loc_groups, lambda g: upper(rtrim(g))), 'LG-PLUME')
)
SELECT s.facility_id, s.subfacility_name, s.sys_sample_code, s.sample_name, s.sample_type_code, s.sys_loc_code,
       s.task_code, s.sample_source, CAST(CAST(s.sample_date AS DATE) AS TIMESTAMP) AS sample_datetime,
       CAST(CAST(s.sample_date AS DATE) AS TIMESTAMP) AS sample_date, 'Single Day' AS sample_date_range,
       CAST(NULL AS TIMESTAMP) AS sample_end_datetime, r.param_desc AS chemical_name,
       r.param_value AS result_qualifier, r.param_value AS report_result, r.param_unit AS report_unit,
       r.measurement_method AS analytic_method, r.measurement_method AS parameter_group_name,
       left(upper(rtrim(r.param_code)), 15) AS cas_rn,
       CASE WHEN upper(trim(r.param_value)) IN ('NM', '--') THEN 'N' ELSE 'Y' END AS detect_flag,
       CASE WHEN upper(trim(r.param_value)) IN ('NM', '--') THEN '<' END AS nd_flag,
       '99' AS mag_report_order, '99' AS param_group_order
FROM samples s
JOIN location_reading r
  ON r.facility_id = s.facility_id AND upper(rtrim(r.sys_loc_code)) = s.sys_loc_code
 AND CAST(r.measurement_date AS DATE) = CAST(s.sample_date AS DATE)
WHERE upper(rtrim(r.param_code)) IN ('DTW', 'PH') AND r.param_desc IS NOT NULL

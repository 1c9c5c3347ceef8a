-- Lab results in reporting units and the day's field readings of the plume and perimeter wells.
WITH {{_current_results}}, {{_all_results}}, wells AS (
    SELECT DISTINCT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code FROM sampling_location
    WHERE list_has_any(list_transform(loc_groups, lambda g: upper(rtrim(g))), ['LG-PLUME', 'LG-PERIM'])
), lab AS (
    SELECT r.*, CASE WHEN detect_flag = 'Y' THEN result_text WHEN rl_num IS NOT NULL THEN reporting_detection_limit
                     ELSE result_text END AS t,
           r.report_value * CASE WHEN unit = lower(trim(default_unit)) THEN 1.0
               WHEN (unit, lower(trim(default_unit))) IN (('mg/l', 'ug/l'), ('mg/kg', 'ug/kg')) THEN 1000.0
               WHEN (unit, lower(trim(default_unit))) IN (('ug/l', 'mg/l'), ('ug/kg', 'mg/kg')) THEN 0.001 END AS v
    FROM res r JOIN wells w ON w.facility_id = r.facility_id AND w.sys_loc_code = r.sys_loc_code
    WHERE sample_type_code IN ('N', 'FD') AND matrix_code = 'WG' AND fraction = 'T'
), figured AS (
    SELECT *, TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38,18)) AS d,
           CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+(\.[0-9]+)?') THEN
            greatest(length(CASE WHEN contains(t, '.')
                                 THEN ltrim(replace(regexp_replace(trim(t), '^[+-]', ''), '.', ''), '0')
                                 ELSE rtrim(ltrim(regexp_replace(trim(t), '^[+-]', ''), '0'), '0') END), 1) END AS n
    FROM lab
)
SELECT facility_id, sys_loc_code, sys_sample_code, coalesce(sample_name, sys_sample_code) AS sample_label, sample_date,
       'LAB' AS source, chemical_name AS parameter, {{_rounded}} AS value, default_unit AS unit, detect_flag,
       reporting_qualifier AS qualifier
FROM figured
UNION ALL
SELECT s.facility_id, w.sys_loc_code, upper(rtrim(s.sys_sample_code)), coalesce(s.sample_name, upper(rtrim(s.sys_sample_code))),
       s.sample_date, 'FIELD', r.param_desc,
       CASE WHEN regexp_full_match(trim(r.param_value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.param_value) AS DOUBLE) END,
       r.param_unit, CASE WHEN upper(trim(r.param_value)) IN ('NM', '--') THEN 'N' ELSE 'Y' END, ''
FROM field_sample s
JOIN wells w ON w.facility_id = s.facility_id AND w.sys_loc_code = upper(rtrim(s.sys_loc_code))
JOIN location_reading r ON r.facility_id = s.facility_id AND upper(rtrim(r.sys_loc_code)) = w.sys_loc_code
     AND CAST(r.measurement_date AS DATE) = CAST(s.sample_date AS DATE)
WHERE upper(rtrim(s.sample_type_code)) IN ('N', 'FD') AND upper(rtrim(s.matrix_code)) = 'WG' AND r.param_desc IS NOT NULL
  AND upper(rtrim(r.param_code)) IN ('DTW', 'PH')

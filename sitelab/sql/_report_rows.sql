-- Shared fragment: site 14's current target results joined to test, sample, location and analyte,
-- with each candidate number parsed from text (NULL unless a plain decimal) and the printed qualifier.
rr AS (
    SELECT r.facility_id, upper(rtrim(s.sys_loc_code)) AS sys_loc_code,
           upper(rtrim(s.sys_sample_code)) AS sys_sample_code, upper(rtrim(s.sample_type_code)) AS sample_type_code,
           s.sample_date, upper(rtrim(s.matrix_code)) AS matrix_code, upper(rtrim(s.task_code)) AS task_code,
           s.start_depth, s.end_depth,
           r.test_id, upper(rtrim(t.analytic_method)) AS analytic_method, upper(rtrim(t.fraction)) AS fraction,
           r.cas_rn, a.chemical_name, upper(rtrim(a.analyte_group)) AS analyte_group, r.detect_flag,
           r.result_numeric, r.result_unit, r.result_error_delta, r.validated_yn, a.action_level, a.action_level_unit,
           upper(rtrim(l.loc_type)) AS loc_type, list_transform(l.loc_groups, lambda g: upper(rtrim(g))) AS loc_groups,
           CASE WHEN regexp_full_match(trim(r.result_text), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(r.result_text) AS DOUBLE) END AS text_num,
           CASE WHEN regexp_full_match(trim(r.reporting_detection_limit), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(r.reporting_detection_limit) AS DOUBLE) END AS rl_num,
           CASE WHEN regexp_full_match(trim(r.method_detection_limit), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(r.method_detection_limit) AS DOUBLE) END AS mdl_num,
           CASE WHEN r.interpreted_qualifiers IS NOT NULL THEN split_part(r.interpreted_qualifiers, ',', 1)
                WHEN r.validator_qualifiers IS NOT NULL THEN r.validator_qualifiers
                WHEN r.detect_flag = 'N' THEN 'U'
                WHEN r.validated_yn = 'N' AND contains(r.lab_qualifiers, 'J') THEN 'J'
                ELSE '' END AS reporting_qualifier
    FROM cur r
    JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    JOIN analyte_ref a ON upper(rtrim(a.cas_rn)) = r.cas_rn
    LEFT JOIN sampling_location l
      ON l.facility_id = s.facility_id AND upper(rtrim(l.sys_loc_code)) = upper(rtrim(s.sys_loc_code))
    WHERE r.facility_id = 14 AND r.result_type_code = 'TRG'
), rl AS (
    SELECT *, CASE WHEN detect_flag = 'Y' THEN coalesce(result_numeric, text_num)
                   WHEN detect_flag = 'N' THEN coalesce(rl_num, text_num) END AS raw_value
    FROM rr
), ugl AS (
    SELECT *, raw_value * CASE lower(trim(result_unit)) WHEN 'ug/l' THEN 1.0 WHEN 'mg/l' THEN 1000.0 END AS report_value,
           'ug/l' AS report_unit
    FROM rl
)

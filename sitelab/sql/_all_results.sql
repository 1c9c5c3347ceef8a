-- Shared fragment: every site's current target results at the reporting limit, joined to test, sample and analyte.
res AS (
    SELECT *, CASE WHEN detect_flag = 'Y' THEN coalesce(result_numeric, text_num)
                   WHEN detect_flag = 'N' THEN coalesce(rl_num, text_num) END AS report_value
    FROM (
        SELECT r.facility_id, upper(rtrim(s.sys_loc_code)) AS sys_loc_code, s.sample_id, s.sample_name,
               upper(rtrim(s.sys_sample_code)) AS sys_sample_code, upper(rtrim(s.parent_sample_code)) AS parent_sample_code,
               upper(rtrim(s.sample_type_code)) AS sample_type_code, s.sample_date,
               upper(rtrim(s.matrix_code)) AS matrix_code, upper(rtrim(s.task_code)) AS task_code,
               r.test_id, upper(rtrim(t.analytic_method)) AS analytic_method, upper(rtrim(t.lab_sdg)) AS lab_sdg,
               t.analysis_date, upper(rtrim(t.fraction)) AS raw_fraction,
               CASE WHEN upper(rtrim(t.fraction)) = 'D' THEN 'D' ELSE 'T' END AS fraction,
               r.cas_rn, a.chemical_name, upper(rtrim(a.analyte_group)) AS analyte_group, a.default_unit, a.action_level,
               a.action_level_unit, r.detect_flag, r.result_numeric, r.result_text, r.result_unit,
               lower(trim(r.result_unit)) AS unit, r.reporting_detection_limit,
               CASE WHEN regexp_full_match(trim(r.result_text), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(r.result_text) AS DOUBLE) END AS text_num,
               CASE WHEN regexp_full_match(trim(r.reporting_detection_limit), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(r.reporting_detection_limit) AS DOUBLE) END AS rl_num,
               CASE WHEN r.interpreted_qualifiers IS NOT NULL THEN split_part(r.interpreted_qualifiers, ',', 1)
                    WHEN r.validator_qualifiers IS NOT NULL THEN r.validator_qualifiers
                    WHEN r.detect_flag = 'N' THEN 'U'
                    WHEN r.validated_yn = 'N' AND contains(r.lab_qualifiers, 'J') THEN 'J'
                    ELSE '' END AS reporting_qualifier
        FROM cur r
        JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
        JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
        JOIN analyte_ref a ON upper(rtrim(a.cas_rn)) = r.cas_rn
        WHERE r.result_type_code = 'TRG')
)

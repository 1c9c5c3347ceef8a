-- Lab and validated labels at the MDL for site 14's target results, by compound group.
WITH cur AS (
    SELECT * FROM (
        SELECT facility_id, test_id, upper(rtrim(cas_rn)) AS cas_rn, result_text, result_unit,
               upper(rtrim(result_type_code)) AS result_type_code, upper(rtrim(detect_flag)) AS detect_flag,
               method_detection_limit, upper(rtrim(lab_qualifiers)) AS lab_qualifiers,
               upper(rtrim(interpreted_qualifiers)) AS interpreted_qualifiers,
               upper(rtrim(validated_yn)) AS validated_yn, approval_a, load_date, ebatch
        FROM lab_result WHERE facility_id = 14)
    QUALIFY row_number() OVER (PARTITION BY facility_id, test_id, cas_rn ORDER BY load_date DESC, ebatch DESC) = 1
), groups(analytic_method, compound_group) AS (
    VALUES ('M8260', 'VOLATILE'), ('M8260', 'ORGANIC'), ('M8270', 'ORGANIC'),
           ('M6010', 'INORGANIC'), ('M7470', 'INORGANIC')
), rows AS (
    SELECT upper(rtrim(s.sys_sample_code)) AS sample_id, t.lab_sample_id,
           strftime(s.sample_date, '%m/%d/%Y') AS sample_collection_date,
           upper(rtrim(s.matrix_code)) AS matrix, g.compound_group,
           upper(rtrim(t.analytic_method)) AS analytic_method, upper(rtrim(t.fraction)) AS fraction,
           a.chemical_name, r.detect_flag, r.lab_qualifiers, r.interpreted_qualifiers, r.validated_yn,
           r.approval_a, r.result_unit,
           CASE WHEN r.detect_flag = 'N' THEN r.method_detection_limit
                WHEN r.detect_flag = 'Y' THEN coalesce(r.result_text, r.method_detection_limit) END AS raw_value
    FROM cur r
    JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    JOIN analyte_ref a ON upper(rtrim(a.cas_rn)) = r.cas_rn
    JOIN groups g ON g.analytic_method = upper(rtrim(t.analytic_method))
    WHERE r.result_type_code = 'TRG'
      AND s.task_code IS NOT NULL AND t.lab_sdg IS NOT NULL
      AND upper(rtrim(s.sample_type_code)) IN ('N', 'FD', 'TB')
), labelled AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(raw_value), '-?[0-9]+(\.[0-9]+)?')
                THEN regexp_extract(trim(raw_value), '^(-?)', 1)
                     || reverse(regexp_replace(regexp_replace(reverse(regexp_extract(trim(raw_value), '^-?([0-9]+)', 1)),
                                                              '([0-9]{3})', '\1,', 'g'), ',$', ''))
                     || regexp_extract(trim(raw_value), '(\.[0-9]+)$', 1)
                ELSE raw_value END AS value
    FROM rows
)
SELECT sample_id, lab_sample_id, sample_collection_date, matrix, compound_group, analytic_method, fraction,
       chemical_name,
       CASE WHEN detect_flag IS NOT NULL THEN
           value || ' ' || CASE WHEN contains(lab_qualifiers, 'J') THEN 'J'
                                WHEN detect_flag = 'N' THEN 'U' ELSE '' END END AS lab_result,
       CASE WHEN detect_flag IS NOT NULL THEN
           value || ' ' || coalesce(interpreted_qualifiers, '')
                 || CASE WHEN validated_yn = 'N' THEN '[nv]' ELSE '' END END AS validated_result,
       approval_a, result_unit
FROM labelled

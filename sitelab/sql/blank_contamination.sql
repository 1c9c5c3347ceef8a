-- Site 14's primary results in SDGs whose trip, equipment or field blanks detected the same analyte.
WITH {{_current_results}}, rows AS (
    SELECT r.facility_id, r.test_id, r.cas_rn, r.detect_flag, r.result_numeric, r.result_unit,
           lower(trim(r.result_unit)) AS unit, upper(rtrim(t.lab_sdg)) AS lab_sdg,
           upper(rtrim(s.sys_sample_code)) AS sys_sample_code, upper(rtrim(s.sample_type_code)) AS st
    FROM cur r
    JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    WHERE r.facility_id = 14 AND r.result_type_code = 'TRG' AND t.lab_sdg IS NOT NULL
), blanks AS (
    SELECT facility_id, lab_sdg, cas_rn, unit, max(result_numeric) AS blank_max,
           count(DISTINCT sys_sample_code) AS blank_samples
    FROM rows
    WHERE st IN ('TB', 'EB', 'FB') AND detect_flag = 'Y' AND result_numeric IS NOT NULL
    GROUP BY facility_id, lab_sdg, cas_rn, unit
)
SELECT p.facility_id, p.lab_sdg, p.cas_rn, p.sys_sample_code, p.test_id, p.result_numeric AS primary_value,
       p.detect_flag, p.result_unit, b.blank_max, b.blank_samples,
       CASE WHEN p.detect_flag = 'Y' AND p.result_numeric IS NOT NULL AND p.result_numeric <= b.blank_max * 5.0
            THEN 'BLANK'
            WHEN p.detect_flag = 'Y' AND p.result_numeric IS NOT NULL THEN 'DETECT'
            ELSE 'NON-DETECT' END AS status
FROM rows p
JOIN blanks b ON b.facility_id = p.facility_id AND b.lab_sdg = p.lab_sdg AND b.cas_rn = p.cas_rn AND b.unit = p.unit
WHERE p.st = 'N'

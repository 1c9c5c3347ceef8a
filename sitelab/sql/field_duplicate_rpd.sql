-- Primary against field-duplicate current target results of site 14, with the relative percent difference.
WITH {{_current_results}}, rows AS (
    SELECT r.facility_id, r.cas_rn, r.detect_flag, r.result_numeric, r.result_unit,
           upper(rtrim(t.analytic_method)) AS analytic_method, upper(rtrim(t.fraction)) AS fraction,
           upper(rtrim(s.sys_sample_code)) AS code, upper(rtrim(s.parent_sample_code)) AS parent,
           upper(rtrim(s.sample_type_code)) AS st, upper(rtrim(s.matrix_code)) AS matrix_code, s.sample_date
    FROM cur r
    JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    WHERE r.facility_id = 14 AND r.result_type_code = 'TRG'
), pairs AS (
    SELECT p.facility_id, p.code AS primary_code, d.code AS duplicate_code, p.sample_date, p.matrix_code,
           p.analytic_method, p.fraction, p.cas_rn, p.result_numeric AS primary_value,
           d.result_numeric AS duplicate_value, p.result_unit,
           CASE WHEN p.detect_flag = 'Y' AND d.detect_flag = 'Y' AND p.result_numeric IS NOT NULL
                 AND d.result_numeric IS NOT NULL AND lower(trim(p.result_unit)) = lower(trim(d.result_unit))
                 AND p.result_numeric + d.result_numeric <> 0
                THEN abs(p.result_numeric - d.result_numeric) / ((p.result_numeric + d.result_numeric) / 2) * 100
           END AS rpd,
           CASE WHEN p.matrix_code IN ('SO', 'SE', 'SL') THEN CAST(50.0 AS DOUBLE) ELSE CAST(30.0 AS DOUBLE) END AS rpd_limit
    FROM rows p
    JOIN rows d ON d.facility_id = p.facility_id AND d.parent = p.code AND d.analytic_method = p.analytic_method
               AND d.fraction IS NOT DISTINCT FROM p.fraction AND d.cas_rn = p.cas_rn
    WHERE p.st = 'N' AND d.st = 'FD'
)
SELECT *, CASE WHEN rpd IS NULL THEN 'NOT COMPARABLE' WHEN rpd > rpd_limit THEN 'EXCEEDS' ELSE 'OK' END AS status
FROM pairs

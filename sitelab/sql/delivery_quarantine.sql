-- Delivered results that reports can't use, with all reasons.
WITH judged AS (
    SELECT r.facility_id, r.test_id, upper(rtrim(r.cas_rn)) AS cas_rn, r.ebatch, r.load_date, concat_ws(',',
        CASE WHEN NOT EXISTS (SELECT 1 FROM edd_load e WHERE e.ebatch = r.ebatch) THEN 'NO_LOAD' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM analyte_ref a WHERE upper(rtrim(a.cas_rn)) = upper(rtrim(r.cas_rn)))
             THEN 'NO_ANALYTE' END,
        CASE WHEN t.test_id IS NULL THEN 'NO_TEST' END,
        CASE WHEN t.test_id IS NOT NULL AND s.sample_id IS NULL THEN 'NO_SAMPLE' END,
        CASE WHEN upper(rtrim(s.sample_type_code)) IN ('N', 'FD') AND l.sys_loc_code IS NULL THEN 'NO_LOCATION' END,
        CASE WHEN upper(rtrim(r.detect_flag)) = 'Y' AND (r.result_numeric IS NOT NULL
                  OR coalesce(regexp_full_match(trim(r.result_text), '[+-]?[0-9]+(\.[0-9]+)?'), false)) THEN NULL
             WHEN upper(rtrim(r.detect_flag)) = 'N'
                  AND (coalesce(regexp_full_match(trim(r.reporting_detection_limit), '[+-]?[0-9]+(\.[0-9]+)?'), false)
                       OR coalesce(regexp_full_match(trim(r.result_text), '[+-]?[0-9]+(\.[0-9]+)?'), false)) THEN NULL
             ELSE 'NO_VALUE' END) AS reasons
    FROM lab_result r
    LEFT JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
    LEFT JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    LEFT JOIN sampling_location l
      ON l.facility_id = s.facility_id AND upper(rtrim(l.sys_loc_code)) = upper(rtrim(s.sys_loc_code))
)
SELECT * FROM judged WHERE reasons <> ''

-- The number to report for every current result at the reporting limit.
WITH {{_current_results}}
SELECT facility_id, test_id, cas_rn,
       CASE WHEN detect_flag = 'Y' THEN result_numeric
            WHEN detect_flag = 'N' THEN coalesce(
                CASE WHEN regexp_full_match(trim(reporting_detection_limit), '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN TRY_CAST(trim(reporting_detection_limit) AS DOUBLE) END,
                CASE WHEN regexp_full_match(trim(result_text), '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN TRY_CAST(trim(result_text) AS DOUBLE) END) END AS value
FROM cur

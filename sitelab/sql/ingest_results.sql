-- The current result table: one row per site, test and analyte, the latest delivery winning.
WITH {{_current_results}}
SELECT facility_id, test_id, cas_rn, result_text, result_numeric, result_unit, result_error_delta, result_type_code,
       detect_flag, reporting_detection_limit, method_detection_limit, quantitation_limit, lab_qualifiers,
       validator_qualifiers, interpreted_qualifiers, validated_yn, approval_a, result_comment, ebatch, load_date
FROM cur

-- Shared fragment: current results of every site, codes normalised; the latest load wins.
cur AS (
    SELECT * FROM (
        SELECT facility_id, test_id, upper(rtrim(cas_rn)) AS cas_rn, result_text, result_numeric, result_unit,
               result_error_delta, upper(rtrim(result_type_code)) AS result_type_code,
               upper(rtrim(detect_flag)) AS detect_flag, reporting_detection_limit, method_detection_limit,
               quantitation_limit, upper(rtrim(lab_qualifiers)) AS lab_qualifiers,
               upper(rtrim(validator_qualifiers)) AS validator_qualifiers,
               upper(rtrim(interpreted_qualifiers)) AS interpreted_qualifiers,
               upper(rtrim(validated_yn)) AS validated_yn, approval_a, result_comment, ebatch, load_date
        FROM lab_result)
    QUALIFY row_number() OVER (PARTITION BY facility_id, test_id, cas_rn ORDER BY load_date DESC, ebatch DESC) = 1
)

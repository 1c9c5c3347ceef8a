-- The current result table kept by the delivery stream, once the whole table has arrived.
WITH {{_current_results}}
SELECT facility_id, test_id, cas_rn, result_text, result_numeric, result_unit, result_error_delta, detect_flag,
       validator_qualifiers, interpreted_qualifiers, validated_yn, ebatch, load_date
FROM cur

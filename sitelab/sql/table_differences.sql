-- Results that the release before 2021 and the one of all loads don't share.
WITH {{_current_results}}, old AS (
    SELECT * FROM (
        SELECT facility_id, test_id, upper(rtrim(cas_rn)) AS cas_rn, result_text, result_numeric, result_unit,
               upper(rtrim(result_type_code)) AS result_type_code, upper(rtrim(detect_flag)) AS detect_flag,
               upper(rtrim(lab_qualifiers)) AS lab_qualifiers, upper(rtrim(validator_qualifiers)) AS validator_qualifiers,
               upper(rtrim(interpreted_qualifiers)) AS interpreted_qualifiers, upper(rtrim(validated_yn)) AS validated_yn,
               ebatch, load_date
        FROM lab_result WHERE load_date < TIMESTAMP '2021-01-01')
    QUALIFY row_number() OVER (PARTITION BY facility_id, test_id, cas_rn ORDER BY load_date DESC, ebatch DESC) = 1
), a AS (
    SELECT * FROM old WHERE result_type_code = 'TRG' AND validator_qualifiers IS DISTINCT FROM 'R'
), b AS (
    SELECT * FROM cur WHERE result_type_code = 'TRG' AND validator_qualifiers IS DISTINCT FROM 'R'
), compared AS (
    SELECT coalesce(a.facility_id, b.facility_id) AS facility_id, coalesce(a.test_id, b.test_id) AS test_id,
           coalesce(a.cas_rn, b.cas_rn) AS cas_rn,
           CASE WHEN a.test_id IS NULL THEN 'ADDED' WHEN b.test_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
           concat_ws(',', CASE WHEN a.result_text IS DISTINCT FROM b.result_text THEN 'result_text' END,
               CASE WHEN a.result_numeric IS DISTINCT FROM b.result_numeric THEN 'result_numeric' END,
               CASE WHEN a.result_unit IS DISTINCT FROM b.result_unit THEN 'result_unit' END,
               CASE WHEN a.detect_flag IS DISTINCT FROM b.detect_flag THEN 'detect_flag' END,
               CASE WHEN a.lab_qualifiers IS DISTINCT FROM b.lab_qualifiers THEN 'lab_qualifiers' END,
               CASE WHEN a.validator_qualifiers IS DISTINCT FROM b.validator_qualifiers THEN 'validator_qualifiers' END,
               CASE WHEN a.interpreted_qualifiers IS DISTINCT FROM b.interpreted_qualifiers THEN 'interpreted_qualifiers' END,
               CASE WHEN a.validated_yn IS DISTINCT FROM b.validated_yn THEN 'validated_yn' END) AS columns
    FROM a FULL JOIN b ON a.facility_id = b.facility_id AND a.test_id = b.test_id AND a.cas_rn = b.cas_rn
)
SELECT facility_id, test_id, cas_rn, change, CASE WHEN change = 'CHANGED' THEN columns END AS changed_columns
FROM compared WHERE change <> 'CHANGED' OR columns <> ''

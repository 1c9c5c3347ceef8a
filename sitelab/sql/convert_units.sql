-- Current results at the reporting limit converted to ug/l with generic and analyte factors.
WITH {{_current_results}}, factors(from_unit, to_unit, chemical_name, factor) AS (
    VALUES ('mg/l', 'ug/l', NULL, 1000.0), ('ug/l', 'mg/l', NULL, 0.001),
           ('mg/kg', 'ug/kg', NULL, 1000.0), ('ug/kg', 'mg/kg', NULL, 0.001),
           ('mg/kg', 'ug/l', 'Lead', 50.0)
), lead AS (
    SELECT f.from_unit, f.to_unit, f.factor, upper(rtrim(a.cas_rn)) AS cas_rn
    FROM factors f LEFT JOIN analyte_ref a ON a.chemical_name = f.chemical_name
), valued AS (
    SELECT test_id, cas_rn, lower(trim(result_unit)) AS unit,
           CASE WHEN detect_flag = 'Y' THEN result_numeric
                WHEN detect_flag = 'N' THEN coalesce(
                    CASE WHEN regexp_full_match(trim(reporting_detection_limit), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trim(reporting_detection_limit) AS DOUBLE) END,
                    CASE WHEN regexp_full_match(trim(result_text), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trim(result_text) AS DOUBLE) END) END AS value
    FROM cur
)
SELECT v.test_id, v.cas_rn, v.value,
       v.value * CASE WHEN v.unit = 'ug/l' THEN 1.0
                      ELSE coalesce((SELECT max(factor) FROM lead f
                                     WHERE f.from_unit = v.unit AND f.to_unit = 'ug/l' AND f.cas_rn = v.cas_rn),
                                    (SELECT max(factor) FROM factors f
                                     WHERE f.from_unit = v.unit AND f.to_unit = 'ug/l' AND f.chemical_name IS NULL))
                 END AS converted,
       'ug/l' AS to_unit
FROM valued v

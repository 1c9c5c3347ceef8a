-- Per location and analyte at site 14: exceedances of the action level and the latest result.
WITH {{_current_results}}, {{_report_rows}}, leveled AS (
    SELECT *, action_level * CASE
              WHEN lower(trim(action_level_unit)) = lower(trim(result_unit)) THEN 1.0
              WHEN lower(trim(action_level_unit)) = 'mg/l' AND lower(trim(result_unit)) = 'ug/l' THEN 1000.0
              WHEN lower(trim(action_level_unit)) = 'ug/l' AND lower(trim(result_unit)) = 'mg/l' THEN 0.001
              WHEN lower(trim(action_level_unit)) = 'mg/kg' AND lower(trim(result_unit)) = 'ug/kg' THEN 1000.0
              WHEN lower(trim(action_level_unit)) = 'ug/kg' AND lower(trim(result_unit)) = 'mg/kg' THEN 0.001
              END AS level
    FROM rl
), flagged AS (
    SELECT *, CASE WHEN level <> 0 THEN raw_value / level END AS ratio,
           detect_flag = 'Y' AND raw_value > level AS exceeds
    FROM leveled
), summary AS (
    SELECT facility_id, sys_loc_code, cas_rn, max(chemical_name) AS chemical_name, count(*)::BIGINT AS results,
           count(*) FILTER (WHERE detect_flag = 'Y')::BIGINT AS detects,
           count(*) FILTER (WHERE exceeds)::BIGINT AS exceedances,
           max(ratio) FILTER (WHERE detect_flag = 'Y') AS max_ratio,
           max(sample_date) AS last_sample_date,
           arg_max_null(raw_value, (sample_date, test_id)) AS last_value,
           arg_max_null(result_unit, (sample_date, test_id)) AS last_unit
    FROM flagged GROUP BY facility_id, sys_loc_code, cas_rn
)
SELECT *, CASE WHEN exceedances > 0 THEN 'EXCEEDS' WHEN detects > 0 THEN 'BELOW' ELSE 'NOT DETECTED' END AS status
FROM summary

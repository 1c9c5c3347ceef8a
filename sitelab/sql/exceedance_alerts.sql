-- The first delivered exceedance of the action level per site, location and analyte.
WITH delivered AS (
    SELECT r.facility_id, upper(rtrim(s.sys_loc_code)) AS sys_loc_code, upper(rtrim(r.cas_rn)) AS cas_rn, r.test_id,
           upper(rtrim(s.sys_sample_code)) AS sys_sample_code, s.sample_date,
           coalesce(r.result_numeric, CASE WHEN regexp_full_match(trim(r.result_text), '[+-]?[0-9]+(\.[0-9]+)?')
                                           THEN TRY_CAST(trim(r.result_text) AS DOUBLE) END) AS value,
           lower(trim(r.result_unit)) AS unit, lower(trim(a.action_level_unit)) AS level_unit, a.action_level, r.load_date
    FROM lab_result r
    JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    JOIN analyte_ref a ON upper(rtrim(a.cas_rn)) = upper(rtrim(r.cas_rn))
    WHERE upper(rtrim(s.sample_type_code)) = 'N' AND s.sys_loc_code IS NOT NULL AND upper(rtrim(r.detect_flag)) = 'Y'
      AND upper(rtrim(r.result_type_code)) = 'TRG' AND a.action_level <> 0
), levels AS (
    SELECT *, action_level * CASE WHEN level_unit = unit THEN 1.0
        WHEN (level_unit, unit) IN (('mg/l', 'ug/l'), ('mg/kg', 'ug/kg')) THEN 1000.0
        WHEN (level_unit, unit) IN (('ug/l', 'mg/l'), ('ug/kg', 'mg/kg')) THEN 0.001 END AS level
    FROM delivered
)
SELECT facility_id, sys_loc_code, cas_rn, test_id, sys_sample_code, sample_date, value, unit, level, load_date
FROM levels WHERE value > level
QUALIFY row_number() OVER (PARTITION BY facility_id, sys_loc_code, cas_rn
                           ORDER BY load_date, value / level DESC, test_id) = 1

-- Locations one edit away from unknown codes on custody forms.
WITH known AS (SELECT DISTINCT facility_id, upper(trim(sys_loc_code)) AS code FROM sampling_location),
unknown AS (
    SELECT c.facility_id, c.entry_id, upper(trim(c.sys_loc_code)) AS written_code, CAST(c.collected AS DATE) AS day
    FROM custody_entry c
    WHERE trim(c.sys_loc_code) <> '' AND NOT EXISTS (
        SELECT 1 FROM known k WHERE k.facility_id = c.facility_id AND k.code = upper(trim(c.sys_loc_code)))
), samples AS (
    SELECT DISTINCT facility_id, upper(trim(sys_loc_code)) AS code, CAST(sample_date AS DATE) AS day FROM field_sample
)
SELECT u.facility_id, u.entry_id, u.written_code, k.code AS suggested_code,
       CASE WHEN k.code IS NULL THEN NULL WHEN s.code IS NULL THEN 'N' ELSE 'Y' END AS sampled_that_day
FROM unknown u
LEFT JOIN known k ON k.facility_id = u.facility_id AND levenshtein(k.code, u.written_code) = 1
LEFT JOIN samples s ON s.facility_id = u.facility_id AND s.code = k.code AND s.day = u.day

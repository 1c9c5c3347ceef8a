-- Site 14's tests of N and FD samples in groundwater and soil, with a task and an SDG.
SELECT s.sample_id, t.test_id
FROM field_sample s
JOIN lab_test t ON t.facility_id = s.facility_id AND t.sample_id = s.sample_id
WHERE s.facility_id = 14
  AND s.task_code IS NOT NULL AND t.lab_sdg IS NOT NULL
  AND upper(rtrim(s.sample_type_code)) IN ('N', 'FD')
  AND upper(rtrim(s.matrix_code)) IN ('WG', 'SO')

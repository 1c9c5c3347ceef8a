-- Distinct samples and lab sample ids of site 14 (types N, FD, TB) with their sorted method lists.
WITH s AS (
    SELECT facility_id, sample_id, upper(rtrim(sys_sample_code)) AS code,
           upper(rtrim(sample_type_code)) AS sample_type, upper(rtrim(task_code)) AS task,
           upper(rtrim(matrix_code)) AS matrix, sample_date
    FROM field_sample WHERE facility_id = 14
), t AS (
    SELECT facility_id, sample_id, upper(rtrim(analytic_method)) AS method,
           upper(rtrim(lab_sdg)) AS sdg, lab_sample_id
    FROM lab_test WHERE facility_id = 14
), m AS (
    SELECT facility_id, sample_id, string_agg(DISTINCT method, ', ' ORDER BY method) AS methods
    FROM t GROUP BY facility_id, sample_id
)
SELECT DISTINCT s.code AS sample_id, s.sample_type, t.lab_sample_id,
       strftime(s.sample_date, '%m/%d/%Y') AS sample_collection_date, s.matrix, m.methods
FROM s
JOIN t ON t.facility_id = s.facility_id AND t.sample_id = s.sample_id
JOIN m ON m.facility_id = s.facility_id AND m.sample_id = s.sample_id
WHERE s.task IS NOT NULL AND s.sample_type IN ('N', 'FD', 'TB') AND t.sdg IS NOT NULL

-- Field samples per delivery day, SDG and matrix at site 14, every task.
WITH s AS (
    SELECT facility_id, sample_id, sample_date, upper(rtrim(matrix_code)) AS matrix_code, ebatch
    FROM field_sample
    WHERE facility_id = 14 AND upper(rtrim(sample_source)) = 'FIELD'
), sdg AS (
    SELECT DISTINCT facility_id, sample_id, upper(rtrim(lab_sdg)) AS lab_sdg
    FROM lab_test WHERE facility_id = 14
), j AS (
    SELECT s.sample_date, s.matrix_code, d.lab_sdg,
           coalesce(strftime(e.edd_date, '%m/%d/%Y'), '--') AS edd_load_date
    FROM s
    LEFT JOIN sdg d ON d.facility_id = s.facility_id AND d.sample_id = s.sample_id
    LEFT JOIN edd_load e ON e.ebatch = s.ebatch
)
SELECT strftime(min(sample_date), '%m/%d/%Y') AS sample_date,
       edd_load_date,
       coalesce(lab_sdg, 'no data') AS lab_sdg,
       count(*)::BIGINT AS sample_count,
       matrix_code AS matrix
FROM j
GROUP BY edd_load_date, coalesce(lab_sdg, 'no data'), matrix_code

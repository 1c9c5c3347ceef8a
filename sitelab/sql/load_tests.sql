-- The test table with codes normalised.
SELECT facility_id, test_id, sample_id, upper(rtrim(analytic_method)) AS analytic_method,
       upper(rtrim(fraction)) AS fraction, upper(rtrim(lab_sdg)) AS lab_sdg, lab_sample_id,
       upper(rtrim(lab_name_code)) AS lab_name_code, analysis_date, ebatch
FROM lab_test

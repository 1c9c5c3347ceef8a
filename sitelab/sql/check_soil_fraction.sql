-- Tests of site 14's soil samples whose fraction is not N.
SELECT upper(rtrim(s.sys_sample_code)) AS sys_sample_code, t.test_id, upper(rtrim(t.analytic_method)) AS analytic_method,
       upper(rtrim(t.fraction)) AS fraction, 'soil fraction not N' AS error_msg
FROM field_sample s JOIN lab_test t ON t.facility_id = s.facility_id AND t.sample_id = s.sample_id
WHERE s.facility_id = 14 AND upper(rtrim(s.matrix_code)) = 'SO'
  AND (t.fraction IS NULL OR upper(rtrim(t.fraction)) <> 'N')

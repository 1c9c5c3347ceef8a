-- Site 14's field samples of task GWM-2015Q2 or with no task (NONE).
SELECT sample_id, upper(rtrim(task_code)) AS task_code
FROM field_sample
WHERE facility_id = 14 AND upper(rtrim(sample_source)) = 'FIELD'
  AND coalesce(upper(rtrim(task_code)), 'NONE') IN ('NONE', 'GWM-2015Q2')

-- The sample table with codes normalised.
SELECT facility_id, sample_id, upper(rtrim(sys_sample_code)) AS sys_sample_code, sample_name,
       upper(rtrim(parent_sample_code)) AS parent_sample_code, upper(rtrim(sys_loc_code)) AS sys_loc_code,
       upper(rtrim(sample_type_code)) AS sample_type_code, upper(rtrim(sample_source)) AS sample_source,
       upper(rtrim(matrix_code)) AS matrix_code, upper(rtrim(task_code)) AS task_code, sample_date, start_depth,
       end_depth, duration, lower(trim(duration_unit)) AS duration_unit, ebatch, sample_remark
FROM field_sample

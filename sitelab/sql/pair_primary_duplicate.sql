-- Primary result and uncertainty beside the lab duplicate's uncertainty, per family, time and analyte.
WITH {{_current_results}}, rows AS (
    SELECT r.facility_id, coalesce(upper(rtrim(s.parent_sample_code)), upper(rtrim(s.sys_sample_code))) AS family,
           s.sample_date, r.cas_rn, upper(rtrim(s.sample_type_code)) AS st, r.result_numeric, r.result_error_delta
    FROM cur r
    JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
), pairs AS (
    SELECT facility_id, family, sample_date, cas_rn,
           max(result_numeric) FILTER (WHERE st = 'N') AS primary_value,
           max(result_error_delta) FILTER (WHERE st = 'N') AS primary_tpu,
           max(result_error_delta) FILTER (WHERE st = 'LR') AS dup_tpu
    FROM rows GROUP BY facility_id, family, sample_date, cas_rn
)
SELECT * FROM pairs WHERE dup_tpu IS NOT NULL

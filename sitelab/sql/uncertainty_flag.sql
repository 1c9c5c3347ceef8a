-- The 1.96 flag of every primary and lab-duplicate pair.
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
), nums AS (
    SELECT *, CASE WHEN regexp_full_match(trim(primary_tpu), '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(trim(primary_tpu) AS DOUBLE) END AS tp,
              CASE WHEN regexp_full_match(trim(dup_tpu), '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(trim(dup_tpu) AS DOUBLE) END AS td
    FROM pairs WHERE dup_tpu IS NOT NULL
), stats AS (
    SELECT *, tp * tp + td * td AS sum_sq,
           CASE WHEN sqrt(tp * tp + td * td) <> 0 THEN primary_value / sqrt(tp * tp + td * td) END AS stat
    FROM nums
)
SELECT facility_id, family, sample_date, cas_rn, sum_sq, TRY_CAST(sqrt(sum_sq) AS DECIMAL(10,2)) AS root,
       TRY_CAST(stat AS DECIMAL(10,2)) AS stat, CASE WHEN abs(stat) > 1.96 THEN 'J' ELSE '--' END AS flag
FROM stats

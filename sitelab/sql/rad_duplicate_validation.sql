-- Radiochemistry primary and lab-duplicate pairs of site 14 in 2015, flagged at 1.96.
WITH cur AS (
    SELECT * FROM (
        SELECT facility_id, test_id, upper(rtrim(cas_rn)) AS cas_rn, result_text, result_numeric,
               result_error_delta, upper(rtrim(detect_flag)) AS detect_flag, reporting_detection_limit,
               upper(rtrim(validator_qualifiers)) AS validator_qualifiers,
               upper(rtrim(interpreted_qualifiers)) AS interpreted_qualifiers, load_date, ebatch
        FROM lab_result WHERE facility_id = 14)
    QUALIFY row_number() OVER (PARTITION BY facility_id, test_id, cas_rn ORDER BY load_date DESC, ebatch DESC) = 1
), scoped AS (
    SELECT coalesce(upper(rtrim(s.parent_sample_code)), upper(rtrim(s.sys_sample_code))) AS family,
           s.sample_date, a.chemical_name, upper(rtrim(s.sample_type_code)) AS sample_type,
           r.result_error_delta, r.detect_flag, r.validator_qualifiers, r.interpreted_qualifiers,
           r.reporting_detection_limit, r.result_text, r.result_numeric AS v, r.result_text AS t
    FROM cur r
    JOIN lab_test lt ON lt.facility_id = r.facility_id AND lt.test_id = r.test_id
    JOIN field_sample s ON s.facility_id = lt.facility_id AND s.sample_id = lt.sample_id
    JOIN analyte_ref a ON upper(rtrim(a.cas_rn)) = r.cas_rn
    WHERE upper(rtrim(a.analyte_group)) = 'RAD'
      AND s.sample_date >= TIMESTAMP '2015-01-01' AND s.sample_date < TIMESTAMP '2016-01-01'
      AND upper(rtrim(s.sample_type_code)) IN ('N', 'FD', 'LCS', 'LCSD', 'MS', 'SD', 'LR', 'BS', 'BD', 'LB')
      AND EXISTS (SELECT 1 FROM test_batch_link b
                  WHERE b.facility_id = r.facility_id AND b.test_id = r.test_id
                    AND upper(rtrim(b.test_batch_type)) = 'ANALYSIS')
), figured AS (
    SELECT *, CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+(\.[0-9]+)?') THEN
            greatest(length(CASE WHEN contains(t, '.')
                                 THEN ltrim(replace(regexp_replace(trim(t), '^[+-]', ''), '.', ''), '0')
                                 ELSE rtrim(ltrim(regexp_replace(trim(t), '^[+-]', ''), '0'), '0') END), 1) END AS n,
           TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38,18)) AS d
    FROM scoped
), valued AS (
    SELECT *,
           CASE WHEN detect_flag = 'Y' THEN CASE WHEN v IS NULL OR n IS NULL THEN v
                              WHEN v = 0 THEN 0.0
                              WHEN d IS NULL THEN v
                              ELSE coalesce(CASE CAST(n - 1 - floor(log10(abs(v))) AS INTEGER)
                                   WHEN -20 THEN round(d, -20)::DOUBLE
                                   WHEN -19 THEN round(d, -19)::DOUBLE
                                   WHEN -18 THEN round(d, -18)::DOUBLE
                                   WHEN -17 THEN round(d, -17)::DOUBLE
                                   WHEN -16 THEN round(d, -16)::DOUBLE
                                   WHEN -15 THEN round(d, -15)::DOUBLE
                                   WHEN -14 THEN round(d, -14)::DOUBLE
                                   WHEN -13 THEN round(d, -13)::DOUBLE
                                   WHEN -12 THEN round(d, -12)::DOUBLE
                                   WHEN -11 THEN round(d, -11)::DOUBLE
                                   WHEN -10 THEN round(d, -10)::DOUBLE
                                   WHEN -9 THEN round(d, -9)::DOUBLE
                                   WHEN -8 THEN round(d, -8)::DOUBLE
                                   WHEN -7 THEN round(d, -7)::DOUBLE
                                   WHEN -6 THEN round(d, -6)::DOUBLE
                                   WHEN -5 THEN round(d, -5)::DOUBLE
                                   WHEN -4 THEN round(d, -4)::DOUBLE
                                   WHEN -3 THEN round(d, -3)::DOUBLE
                                   WHEN -2 THEN round(d, -2)::DOUBLE
                                   WHEN -1 THEN round(d, -1)::DOUBLE
                                   WHEN 0 THEN round(d, 0)::DOUBLE
                                   WHEN 1 THEN round(d, 1)::DOUBLE
                                   WHEN 2 THEN round(d, 2)::DOUBLE
                                   WHEN 3 THEN round(d, 3)::DOUBLE
                                   WHEN 4 THEN round(d, 4)::DOUBLE
                                   WHEN 5 THEN round(d, 5)::DOUBLE
                                   WHEN 6 THEN round(d, 6)::DOUBLE
                                   WHEN 7 THEN round(d, 7)::DOUBLE
                                   WHEN 8 THEN round(d, 8)::DOUBLE
                                   WHEN 9 THEN round(d, 9)::DOUBLE
                                   WHEN 10 THEN round(d, 10)::DOUBLE
                                   WHEN 11 THEN round(d, 11)::DOUBLE
                                   WHEN 12 THEN round(d, 12)::DOUBLE
                                   WHEN 13 THEN round(d, 13)::DOUBLE
                                   WHEN 14 THEN round(d, 14)::DOUBLE
                                   WHEN 15 THEN round(d, 15)::DOUBLE
                                   WHEN 16 THEN round(d, 16)::DOUBLE
                                   WHEN 17 THEN round(d, 17)::DOUBLE
                                   WHEN 18 THEN round(d, 18)::DOUBLE
                              END, v) END
                WHEN detect_flag = 'N' THEN coalesce(
                    CASE WHEN regexp_full_match(trim(reporting_detection_limit), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trim(reporting_detection_limit) AS DOUBLE) END,
                    CASE WHEN regexp_full_match(trim(result_text), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trim(result_text) AS DOUBLE) END) END AS value,
           CASE WHEN interpreted_qualifiers IS NOT NULL THEN split_part(interpreted_qualifiers, ',', 1)
                WHEN validator_qualifiers IS NOT NULL THEN validator_qualifiers
                WHEN detect_flag = 'N' THEN 'U' ELSE '' END AS qual
    FROM figured
), pairs AS (
    SELECT family, sample_date, chemical_name,
           max(value) FILTER (WHERE sample_type = 'N') AS primary_result,
           max(qual) FILTER (WHERE sample_type = 'N') AS primary_qual,
           max(result_error_delta) FILTER (WHERE sample_type = 'N') AS primary_tpu,
           max(result_error_delta) FILTER (WHERE sample_type = 'LR') AS lab_dup_tpu
    FROM valued GROUP BY family, sample_date, chemical_name
), stats AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(primary_tpu), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(primary_tpu) AS DOUBLE) END AS tp,
           CASE WHEN regexp_full_match(trim(lab_dup_tpu), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(lab_dup_tpu) AS DOUBLE) END AS td
    FROM pairs WHERE lab_dup_tpu IS NOT NULL
), computed AS (
    SELECT *, tp * tp + td * td AS ss, sqrt(tp * tp + td * td) AS root,
           CASE WHEN sqrt(tp * tp + td * td) <> 0 THEN primary_result / sqrt(tp * tp + td * td) END AS stat
    FROM stats
)
SELECT family AS sample_id, sample_date, chemical_name, primary_result, primary_qual,
       '+/-' || primary_tpu AS primary_tpu, '+/-' || lab_dup_tpu AS lab_dup_tpu,
       ss AS ld_sum_of_sqs, TRY_CAST(root AS DECIMAL(10,2)) AS ld_sqrt_of_sum,
       TRY_CAST(stat AS DECIMAL(10,2)) AS ld_stat_error,
       CASE WHEN abs(stat) > 1.96 THEN 'J' ELSE '--' END AS ld_qual
FROM computed

-- '< # Q' labels with the not-validated mark for site 14's results in their own units.
WITH {{_current_results}}, {{_report_rows}}
SELECT test_id, cas_rn,
       CASE WHEN detect_flag = 'N' THEN '< ' ELSE '' END || regexp_replace(regexp_replace(CAST(TRY_CAST(CAST(raw_value AS VARCHAR) AS DECIMAL(38,6)) AS VARCHAR), '0+$', ''), '\.$', '') || ' ' || reporting_qualifier
           || CASE WHEN validated_yn = 'N' THEN '[nv]' ELSE '' END AS label
FROM rl

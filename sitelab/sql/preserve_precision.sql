-- Detected values of every current result rounded to the significant figures of their text.
WITH cur AS (
    SELECT * FROM (
        SELECT facility_id, test_id, upper(rtrim(cas_rn)) AS cas_rn, result_text, result_numeric,
               upper(rtrim(detect_flag)) AS detect_flag, load_date, ebatch
        FROM lab_result)
    QUALIFY row_number() OVER (PARTITION BY facility_id, test_id, cas_rn ORDER BY load_date DESC, ebatch DESC) = 1
), figured AS (
    SELECT test_id, cas_rn, result_text, detect_flag, result_numeric AS v, result_text AS t,
           CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+(\.[0-9]+)?') THEN
            greatest(length(CASE WHEN contains(t, '.')
                                 THEN ltrim(replace(regexp_replace(trim(t), '^[+-]', ''), '.', ''), '0')
                                 ELSE rtrim(ltrim(regexp_replace(trim(t), '^[+-]', ''), '0'), '0') END), 1) END AS n,
           TRY_CAST(CAST(result_numeric AS VARCHAR) AS DECIMAL(38,18)) AS d
    FROM cur
)
SELECT test_id, cas_rn, result_text, CAST(n AS INTEGER) AS figures,
       CASE WHEN detect_flag = 'Y' AND n IS NOT NULL
            THEN {{_rounded}}
            ELSE v END AS rounded
FROM figured

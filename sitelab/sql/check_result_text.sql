-- Current results of site 14 whose text is not a plain decimal number.
WITH {{_current_results}}
SELECT test_id, cas_rn, result_text,
       CASE WHEN contains(result_text, '<') OR contains(result_text, '>') THEN 'censored value'
            ELSE 'non-numeric text' END AS error_msg
FROM cur
WHERE facility_id = 14 AND result_text IS NOT NULL
  AND NOT regexp_full_match(trim(result_text), '-?[0-9]+(\.[0-9]+)?')

-- Current result texts with thousands separators in plain numbers.
WITH {{_current_results}}
SELECT test_id, cas_rn, result_text,
       CASE WHEN regexp_full_match(trim(result_text), '-?[0-9]+(\.[0-9]+)?')
            THEN regexp_extract(trim(result_text), '^(-?)', 1)
                 || reverse(regexp_replace(regexp_replace(reverse(regexp_extract(trim(result_text), '^-?([0-9]+)', 1)),
                                                          '([0-9]{3})', '\1,', 'g'), ',$', ''))
                 || regexp_extract(trim(result_text), '(\.[0-9]+)$', 1)
            ELSE result_text END AS grouped_text
FROM cur

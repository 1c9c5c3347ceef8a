-- Current results of site 14 with an E in the result text or the lab qualifier.
WITH {{_current_results}}, marked AS (
    SELECT test_id, cas_rn, coalesce(contains(upper(result_text), 'E'), false) AS in_text,
           coalesce(contains(upper(lab_qualifiers), 'E'), false) AS in_qual
    FROM cur WHERE facility_id = 14
)
SELECT test_id, cas_rn,
       CASE WHEN in_text AND in_qual THEN 'both' WHEN in_text THEN 'text' ELSE 'qualifier' END AS where_found
FROM marked WHERE in_text OR in_qual

-- Current results of site 14 with no validated flag.
WITH {{_current_results}}
SELECT test_id, cas_rn, ebatch FROM cur
WHERE facility_id = 14 AND (validated_yn IS NULL OR trim(validated_yn) = '')

-- Detected current results of site 14 carrying a U in a qualifier.
WITH {{_current_results}}
SELECT test_id, cas_rn, lab_qualifiers, validator_qualifiers, interpreted_qualifiers
FROM cur
WHERE facility_id = 14 AND detect_flag = 'Y'
  AND (contains(lab_qualifiers, 'U') OR contains(validator_qualifiers, 'U') OR contains(interpreted_qualifiers, 'U'))

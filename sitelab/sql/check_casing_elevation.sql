-- Findings of integrity check 07 at site 14.
WITH {{_integrity_findings}}
SELECT check_id, check_name, subfacility, value_type, value_name, error_msg
FROM findings WHERE facility_id = 14 AND check_id = '07'

-- The integrity report of site 14: its findings and a pass row for each check without findings.
WITH {{_integrity_findings}}
SELECT check_id, check_name, subfacility, value_type, value_name, error_msg FROM findings WHERE facility_id = 14
UNION ALL
SELECT check_id, pass_text, '--', '--', '--', 'ok' FROM pass
WHERE check_id NOT IN (SELECT check_id FROM findings WHERE facility_id = 14)

-- Pass rows of site 42: one per integrity check that found nothing there.
WITH {{_integrity_findings}}
SELECT check_id, pass_text AS check_name, '--' AS subfacility, '--' AS value_type, '--' AS value_name, 'ok' AS error_msg
FROM pass WHERE check_id NOT IN (SELECT check_id FROM findings WHERE facility_id = 42)

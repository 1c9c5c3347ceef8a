-- The integrity report of every site in the site table, each checked on its own rows.
WITH {{_integrity_findings}}
SELECT f.facility_id, f.check_id, f.check_name, f.subfacility, f.value_type, f.value_name, f.error_msg
FROM findings f WHERE f.facility_id IN (SELECT facility_id FROM site)
UNION ALL
SELECT st.facility_id, p.check_id, p.pass_text, '--', '--', '--', 'ok'
FROM site st CROSS JOIN pass p
WHERE NOT EXISTS (SELECT 1 FROM findings f WHERE f.facility_id = st.facility_id AND f.check_id = p.check_id)

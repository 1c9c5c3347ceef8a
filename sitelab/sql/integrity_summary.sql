-- Findings per site and integrity check, with an ok/findings status.
WITH {{_integrity_findings}}, counts AS (
    SELECT st.facility_id, p.check_id,
           (SELECT count(*) FROM findings f WHERE f.facility_id = st.facility_id AND f.check_id = p.check_id) AS n
    FROM site st CROSS JOIN pass p
)
SELECT facility_id, check_id, n::BIGINT AS finding_count, CASE WHEN n = 0 THEN 'ok' ELSE 'findings' END AS status
FROM counts

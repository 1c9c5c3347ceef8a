-- Each lab delivery's declared row count against the result rows received, with current and late rows.
WITH r AS (
    SELECT facility_id, test_id, upper(rtrim(cas_rn)) AS cas_rn, ebatch, load_date FROM lab_result
), winners AS (
    SELECT facility_id, test_id, cas_rn, arg_max(ebatch, (load_date, ebatch)) AS ebatch
    FROM r GROUP BY facility_id, test_id, cas_rn
), received AS (
    SELECT ebatch, count(*) AS n FROM r GROUP BY ebatch
), current_keys AS (
    SELECT ebatch, count(*) AS n FROM winners GROUP BY ebatch
), late AS (
    SELECT r.ebatch, count(*) AS n
    FROM r
    JOIN lab_test t ON t.facility_id = r.facility_id AND t.test_id = r.test_id
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    WHERE r.load_date > s.sample_date + INTERVAL 365 DAY
    GROUP BY r.ebatch
)
SELECT e.ebatch, e.facility_id, e.edd_date, e.declared_rows,
       coalesce(rc.n, 0)::BIGINT AS received_rows, coalesce(ck.n, 0)::BIGINT AS current_rows,
       coalesce(lt.n, 0)::BIGINT AS late_rows,
       CASE WHEN e.declared_rows = coalesce(rc.n, 0) THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM edd_load e
LEFT JOIN received rc ON rc.ebatch = e.ebatch
LEFT JOIN current_keys ck ON ck.ebatch = e.ebatch
LEFT JOIN late lt ON lt.ebatch = e.ebatch

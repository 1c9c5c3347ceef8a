-- The root primary of every sample's parent chain, through any number of levels.
WITH RECURSIVE s AS (
    SELECT facility_id, sample_id, upper(rtrim(sys_sample_code)) AS code, upper(rtrim(parent_sample_code)) AS parent
    FROM field_sample
), walk(sample_id, facility_id, code, parent, depth, path) AS (
    SELECT sample_id, facility_id, code, parent, 0, [code] FROM s
    UNION ALL
    SELECT w.sample_id, w.facility_id, p.code, p.parent, w.depth + 1, list_append(w.path, p.code)
    FROM walk w JOIN s p ON p.facility_id = w.facility_id AND p.code = w.parent
    WHERE NOT list_contains(w.path, p.code)
), last AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY depth DESC) = 1
), classified AS (
    SELECT l.sample_id, l.code, l.depth, l.path,
           l.parent IS NOT NULL AND EXISTS (SELECT 1 FROM s p WHERE p.facility_id = l.facility_id AND p.code = l.parent)
               AS cycle,
           l.parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s p WHERE p.facility_id = l.facility_id AND p.code = l.parent)
               AS orphan
    FROM last l
)
SELECT j.sample_id, j.path[1] AS sys_sample_code,
       CASE WHEN NOT j.cycle THEN j.code END AS root_code,
       CASE WHEN NOT j.cycle THEN j.depth END::INTEGER AS depth,
       CASE WHEN j.orphan AND NOT j.cycle THEN 'Y' ELSE 'N' END AS orphan
FROM classified j

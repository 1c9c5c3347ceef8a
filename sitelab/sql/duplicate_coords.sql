-- Sampled locations of site 14 sharing a cut secondary x coordinate, with numbered groups.
WITH sampled AS (
    SELECT DISTINCT facility_id, upper(rtrim(sys_loc_code)) AS loc FROM field_sample WHERE facility_id = 14
), cand AS (
    SELECT DISTINCT upper(rtrim(c.sys_loc_code)) AS sys_loc_code, upper(rtrim(c.coord_type_code)) AS coord_type_code,
           upper(rtrim(c.identifier)) AS identifier,
           CASE WHEN strpos(c.x_coord, '.') > 0 THEN left(c.x_coord, strpos(c.x_coord, '.') + 2) ELSE c.x_coord END AS x_coord,
           CASE WHEN strpos(c.x_coord, '.') > 0 THEN left(c.y_coord, strpos(c.y_coord, '.') + 2) ELSE c.y_coord END AS y_coord
    FROM location_coord c
    WHERE c.facility_id = 14 AND c.x_coord IS NOT NULL
      AND upper(rtrim(c.identifier)) = 'SECONDARY' AND NOT contains(upper(c.coord_type_code), 'LAT')
      AND EXISTS (SELECT 1 FROM sampled s WHERE s.facility_id = c.facility_id AND s.loc = upper(rtrim(c.sys_loc_code)))
), dup AS (
    SELECT x_coord FROM cand GROUP BY x_coord HAVING count(x_coord) > 1 AND count(y_coord) > 1
)
SELECT sys_loc_code, x_coord, y_coord, CAST(dense_rank() OVER (ORDER BY x_coord) AS INTEGER) AS dup_id
FROM cand WHERE x_coord IN (SELECT x_coord FROM dup)
ORDER BY x_coord, sys_loc_code

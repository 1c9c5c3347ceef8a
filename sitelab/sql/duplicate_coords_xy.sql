-- Sampled locations of site 14 whose cut secondary x and y both coincide, with numbered groups.
WITH sampled AS (
    SELECT DISTINCT facility_id, upper(rtrim(sys_loc_code)) AS loc FROM field_sample WHERE facility_id = 14
), cand AS (
    SELECT DISTINCT upper(rtrim(c.sys_loc_code)) AS sys_loc_code,
           CASE WHEN strpos(c.x_coord, '.') > 0 THEN left(c.x_coord, strpos(c.x_coord, '.') + 2) ELSE c.x_coord END AS x_coord,
           CASE WHEN strpos(c.y_coord, '.') > 0 THEN left(c.y_coord, strpos(c.y_coord, '.') + 2) ELSE c.y_coord END AS y_coord
    FROM location_coord c
    WHERE c.facility_id = 14 AND c.x_coord IS NOT NULL AND c.y_coord IS NOT NULL
      AND upper(rtrim(c.identifier)) = 'SECONDARY' AND NOT contains(upper(c.coord_type_code), 'LAT')
      AND EXISTS (SELECT 1 FROM sampled s WHERE s.facility_id = c.facility_id AND s.loc = upper(rtrim(c.sys_loc_code)))
), dup AS (
    SELECT x_coord, y_coord FROM cand GROUP BY x_coord, y_coord HAVING count(DISTINCT sys_loc_code) > 1
)
SELECT c.sys_loc_code, c.x_coord, c.y_coord,
       CAST(dense_rank() OVER (ORDER BY c.x_coord, c.y_coord) AS INTEGER) AS dup_id
FROM cand c JOIN dup d ON d.x_coord = c.x_coord AND d.y_coord = c.y_coord

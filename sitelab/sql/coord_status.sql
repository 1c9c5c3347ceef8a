-- Coordinate status of site 14's locations in areas OU-1 and AOC-1, once per coordinate row.
WITH area AS (
    SELECT facility_id, upper(rtrim(subfacility_code)) AS code FROM site_area
), matches AS (
    SELECT * FROM area WHERE code IN ('OU-1', 'AOC-1')
), scope AS (
    SELECT code FROM area
    WHERE facility_id = 14
      AND (code IN (SELECT code FROM matches) OR (SELECT count(*) FROM matches) = 0)
), loc AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, loc_name,
           upper(rtrim(subfacility_code)) AS subfacility_code
    FROM sampling_location WHERE facility_id = 14
), coord AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code FROM location_coord WHERE facility_id = 14
)
SELECT l.subfacility_code, l.sys_loc_code, l.loc_name,
       CASE WHEN c.sys_loc_code IS NULL THEN 'Missing Coord' ELSE 'Has Coord' END AS coord_status
FROM loc l
LEFT JOIN coord c ON c.facility_id = l.facility_id AND c.sys_loc_code = l.sys_loc_code
WHERE l.subfacility_code IN (SELECT code FROM scope)
ORDER BY l.subfacility_code, l.sys_loc_code

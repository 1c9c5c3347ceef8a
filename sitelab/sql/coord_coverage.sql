-- Rows missing and having coordinates per area of site 14's coordinate status over all areas.
WITH loc AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code,
           upper(rtrim(subfacility_code)) AS subfacility_code
    FROM sampling_location WHERE facility_id = 14
), coord AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code FROM location_coord WHERE facility_id = 14
), status AS (
    SELECT l.subfacility_code, c.sys_loc_code IS NOT NULL AS has
    FROM loc l
    LEFT JOIN coord c ON c.facility_id = l.facility_id AND c.sys_loc_code = l.sys_loc_code
    WHERE l.subfacility_code IN (SELECT upper(rtrim(subfacility_code)) FROM site_area WHERE facility_id = 14)
)
SELECT subfacility_code, count(*) FILTER (WHERE NOT has)::BIGINT AS missing_count,
       count(*) FILTER (WHERE has)::BIGINT AS has_count
FROM status GROUP BY subfacility_code

-- Pairs of a site's locations within 25 feet of each other.
WITH {{_positions}}
SELECT a.facility_id, a.sys_loc_code AS sys_loc_code_a, b.sys_loc_code AS sys_loc_code_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_ft
FROM pos a
JOIN pos b ON b.facility_id = a.facility_id AND a.sys_loc_code < b.sys_loc_code
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 25

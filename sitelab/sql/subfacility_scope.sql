-- Areas AOC-99 and OU-1 of site 14, or all of its areas when no listed code exists anywhere.
WITH area AS (
    SELECT facility_id, upper(rtrim(subfacility_code)) AS subfacility_code, subfacility_name FROM site_area
), matches AS (
    SELECT * FROM area WHERE subfacility_code IN ('AOC-99', 'OU-1')
)
SELECT facility_id, subfacility_code, subfacility_name FROM area
WHERE facility_id = 14
  AND (subfacility_code IN (SELECT subfacility_code FROM matches) OR (SELECT count(*) FROM matches) = 0)

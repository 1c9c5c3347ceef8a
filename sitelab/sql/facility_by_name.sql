-- The site whose name contains 'rail yard', ignoring case.
SELECT facility_id, facility_name FROM site WHERE facility_name ILIKE '%rail yard%'

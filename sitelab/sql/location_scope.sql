-- Site 14's locations in groups LG-PLUME or LG-POC, plus location MW-0000017.
SELECT DISTINCT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code
FROM sampling_location
WHERE facility_id = 14
  AND (list_has_any(list_transform(loc_groups, lambda g: upper(rtrim(g))), ['LG-PLUME', 'LG-POC'])
       OR upper(rtrim(sys_loc_code)) = 'MW-0000017')

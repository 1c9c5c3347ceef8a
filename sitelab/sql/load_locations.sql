-- The location table with codes and list elements normalised.
SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, loc_name, upper(rtrim(subfacility_code)) AS subfacility_code,
       upper(rtrim(loc_type)) AS loc_type,
       list_transform(loc_groups, lambda x: upper(rtrim(x))) AS loc_groups,
       list_transform(well_segments, lambda x: upper(rtrim(x))) AS well_segments,
       list_transform(elev_refs, lambda x: upper(rtrim(x))) AS elev_refs
FROM sampling_location

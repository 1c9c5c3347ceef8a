-- Shared fragment: the findings of the nine integrity checks for every site, and the pass texts.
s AS (
    SELECT facility_id, sample_id, upper(rtrim(sys_sample_code)) AS code, upper(rtrim(sys_loc_code)) AS loc,
           upper(rtrim(sample_type_code)) AS st, upper(rtrim(sample_source)) AS src,
           upper(rtrim(task_code)) AS task, upper(rtrim(matrix_code)) AS mx, start_depth, end_depth
    FROM field_sample
), l AS (
    SELECT facility_id, upper(rtrim(sys_loc_code)) AS loc, upper(rtrim(subfacility_code)) AS sub,
           upper(rtrim(loc_type)) AS lt,
           list_transform(well_segments, lambda x: upper(rtrim(x))) AS segs,
           list_transform(elev_refs, lambda x: upper(rtrim(x))) AS refs
    FROM sampling_location
), lf AS (
    SELECT * FROM l
    WHERE lt IS NOT NULL AND NOT contains(lt, 'IDW') AND NOT contains(lt, 'WASTE') AND NOT contains(lt, 'QC')
), c AS (
    SELECT DISTINCT facility_id, upper(rtrim(sys_loc_code)) AS loc FROM location_coord
), t AS (
    SELECT facility_id, test_id, sample_id, upper(rtrim(lab_name_code)) AS lab FROM lab_test
), cur AS (
    SELECT * FROM (
        SELECT facility_id, test_id, upper(rtrim(cas_rn)) AS cas_rn,
               upper(rtrim(lab_qualifiers)) AS lab_q, upper(rtrim(validator_qualifiers)) AS val_q,
               upper(rtrim(interpreted_qualifiers)) AS int_q, load_date, ebatch
        FROM lab_result)
    QUALIFY row_number() OVER (PARTITION BY facility_id, test_id, cas_rn ORDER BY load_date DESC, ebatch DESC) = 1
), q AS (
    SELECT facility_id, lab_q, val_q, int_q, count(*) AS n
    FROM cur
    WHERE val_q IS NOT NULL AND int_q IS NOT NULL AND NOT (val_q LIKE int_q)
    GROUP BY facility_id, lab_q, val_q, int_q
), findings AS (
    SELECT DISTINCT * FROM (
        SELECT s.facility_id, '01' AS check_id, 'Sample has task code.' AS check_name, l.sub AS subfacility,
               'sys_sample_code' AS value_type, s.code AS value_name, 'task code missing' AS error_msg
        FROM s JOIN l ON l.facility_id = s.facility_id AND l.loc = s.loc
        WHERE s.src = 'FIELD' AND s.task IS NULL
        UNION ALL
        SELECT s.facility_id, '02', 'Field sample source = ''field'' for field samples.', l.sub,
               'sys_sample_code', s.code, CASE WHEN s.src IS NULL THEN 'sample source missing' END
        FROM s JOIN l ON l.facility_id = s.facility_id AND l.loc = s.loc
        WHERE s.st IN ('N', 'FD', 'TB', 'EB', 'FB') AND (s.src IS NULL OR s.src <> 'FIELD')
        UNION ALL
        SELECT s.facility_id, '03', 'Samples with no sys_loc_code', 'NA', 'sys_sample_code', s.code,
               'sys_loc_code Missing'
        FROM s WHERE s.st IN ('N', 'FD') AND s.loc IS NULL
        UNION ALL
        SELECT s.facility_id, '04', 'test_id with no lab_name_code', l.sub, 'sys_sample_code [test_id]',
               left(s.code, 20) || ' [' || CAST(t.test_id AS VARCHAR) || ']', 'lab_name_code missing'
        FROM s
        JOIN t ON t.facility_id = s.facility_id AND t.sample_id = s.sample_id
        JOIN l ON l.facility_id = s.facility_id AND l.loc = s.loc
        WHERE s.st IN ('N', 'FD', 'TB', 'EB', 'FB') AND t.lab IS NULL
        UNION ALL
        SELECT lf.facility_id, '05', 'Location with no coordinates', lf.sub, 'sys_loc_code', lf.loc, 'Missing Coord'
        FROM lf WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.facility_id = lf.facility_id AND c.loc = lf.loc)
        UNION ALL
        SELECT facility_id, '06', 'Monitoring Well with no screen interval', sub, 'sys_loc_code', loc,
               'Missing ''Screened Interval'' in well_segments'
        FROM lf WHERE lt = 'MONITORING WELL' AND NOT coalesce(list_contains(segs, 'SCREENED INTERVAL'), false)
        UNION ALL
        SELECT facility_id, '07', 'Monitoring Well with no TOC', sub, 'sys_loc_code', loc, 'Missing TOC in elev_refs'
        FROM lf WHERE lt = 'MONITORING WELL' AND NOT coalesce(list_contains(refs, 'TOC'), false)
        UNION ALL
        SELECT s.facility_id, '08', 'Soil or Sed with missing sample depth', l.sub, 'sys_sample_code', s.code,
               CASE WHEN s.start_depth IS NULL AND s.end_depth IS NULL THEN 'missing start and end depth'
                    WHEN s.start_depth IS NULL THEN 'missing start depth' ELSE 'missing end depth' END
        FROM s JOIN l ON l.facility_id = s.facility_id AND l.loc = s.loc
        WHERE s.mx IN ('SO', 'SE') AND (s.start_depth IS NULL OR s.end_depth IS NULL)
          AND l.lt IS NOT NULL AND NOT contains(l.lt, 'IDW') AND NOT contains(l.lt, 'QC')
        UNION ALL
        SELECT facility_id, '09', 'Interpreted Qual <> Validator Qual', 'NA', 'Val Qual / Interp Qual (Count)',
               val_q || ' / ' || int_q || ' (' || CAST(n AS VARCHAR) || ')', 'Interpreted Qual <> Validator Qual'
        FROM q)
), pass(check_id, pass_text) AS (
    VALUES ('01', 'All Samples Have task_codes'),
           ('02', 'All field samples flagged as sample_source = ''field'''),
           ('03', 'All field samples Have sys_loc_codes'),
           ('04', 'All test_ids have lab_name_code'),
           ('05', 'All locations have coordinates'),
           ('06', 'All Monitoring Wells have Screen Intervals'),
           ('07', 'All Monitoring Wells have TOC'),
           ('08', 'All Soil and Sed Samples have depths'),
           ('09', 'All Val Quals = Interp Quals')
)

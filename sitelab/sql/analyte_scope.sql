-- The radiochemistry group plus benzene.
SELECT DISTINCT upper(rtrim(cas_rn)) AS cas_rn, chemical_name, upper(rtrim(analyte_group)) AS analyte_group,
       upper(rtrim(analytic_method)) AS analytic_method, report_order, default_unit
FROM analyte_ref
WHERE upper(rtrim(analyte_group)) = 'RAD'
   OR upper(rtrim(cas_rn)) IN (SELECT upper(rtrim(cas_rn)) FROM analyte_ref WHERE lower(chemical_name) = 'benzene')

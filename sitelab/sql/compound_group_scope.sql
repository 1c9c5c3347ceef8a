-- Compound groups of the methods tested at site 14.
WITH groups(analytic_method, compound_group) AS (
    VALUES ('M8260', 'VOLATILE'), ('M8260', 'ORGANIC'), ('M8270', 'ORGANIC'),
           ('M6010', 'INORGANIC'), ('M7470', 'INORGANIC')
), methods AS (
    SELECT DISTINCT facility_id, upper(rtrim(analytic_method)) AS analytic_method FROM lab_test WHERE facility_id = 14
)
SELECT m.facility_id, g.compound_group, m.analytic_method
FROM methods m JOIN groups g ON g.analytic_method = m.analytic_method

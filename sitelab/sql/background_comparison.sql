-- Rank-sum test of site against background concentrations per site, medium, analyte, fraction and unit.
WITH {{_current_results}}, {{_all_results}}, vals AS (
    SELECT r.facility_id, r.matrix_code, r.cas_rn, r.fraction, r.unit, r.report_value AS x,
           coalesce(list_contains(list_transform(l.loc_groups, lambda g: upper(rtrim(g))), 'LG-BKGD'), false) AS bg
    FROM res r
    LEFT JOIN sampling_location l ON l.facility_id = r.facility_id AND upper(rtrim(l.sys_loc_code)) = r.sys_loc_code
    WHERE r.sample_type_code = 'N' AND r.sys_loc_code IS NOT NULL AND r.report_value IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY facility_id, matrix_code, cas_rn, fraction, unit ORDER BY x) AS low,
           count(*) OVER (PARTITION BY facility_id, matrix_code, cas_rn, fraction, unit, x) AS t
    FROM vals
), sums AS (
    SELECT facility_id, matrix_code, cas_rn, fraction, unit, count(*) FILTER (NOT bg) AS n, count(*) FILTER (bg) AS m,
           sum(low + (t - 1) / 2) FILTER (NOT bg) AS ranks, sum(t * t - 1)::DOUBLE AS ties, min(x) = max(x) AS flat
    FROM ranked GROUP BY ALL
), tested AS (
    SELECT *, ranks - n * (n + 1) / 2 AS u, n * m / 12 * (n + m + 1 - ties / ((n + m) * (n + m - 1))) AS v
    FROM sums WHERE n > 0 AND m > 0
), scored AS (
    SELECT *, CASE WHEN NOT flat THEN (u - n * m / 2) / sqrt(v) END AS z FROM tested
)
SELECT facility_id, matrix_code, cas_rn, fraction, unit, n AS n_site, m AS n_background, u, z,
       CASE WHEN z > 1.645 THEN 'Y' ELSE 'N' END AS above_background
FROM scored

-- Results far from the median of the three years before at their location, by the median absolute difference.
WITH {{_current_results}}, {{_all_results}}, vals AS (
    SELECT facility_id, sys_loc_code, matrix_code, cas_rn, fraction, unit, test_id, report_value AS x,
           CAST(sample_date AS DATE) AS day
    FROM res WHERE sample_type_code = 'N' AND sys_loc_code IS NOT NULL AND report_value IS NOT NULL
), earlier AS (
    SELECT a.facility_id, a.test_id, a.cas_rn, a.x, count(b.x) AS n, median(b.x) AS m, list(b.x) AS xs
    FROM vals a
    LEFT JOIN vals b ON b.facility_id = a.facility_id AND b.sys_loc_code = a.sys_loc_code AND b.matrix_code = a.matrix_code
         AND b.cas_rn = a.cas_rn AND b.fraction = a.fraction AND b.unit = a.unit AND b.day < a.day AND a.day - b.day <= 1095
    GROUP BY ALL
), spreads AS (
    SELECT *, CASE WHEN n > 0 THEN list_aggregate(list_transform(xs, lambda y: abs(y - m)), 'median') END AS s FROM earlier
)
SELECT facility_id, test_id, cas_rn, x AS report_value, n AS n_before, m AS median_before, s AS spread_before,
       CASE WHEN n < 4 THEN NULL WHEN abs(x - m) > 3.5 * s / 0.6745 THEN 'Y' ELSE 'N' END AS outlier
FROM spreads

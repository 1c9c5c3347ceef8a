-- Site 14's tests analysed later after sampling than their method's holding time.
WITH holding(analytic_method, holding_days) AS (
    VALUES ('M8260', 14.0), ('M8270', 7.0), ('M6010', 180.0), ('M7470', 28.0), ('M300', 28.0), ('M9060', 28.0),
           ('R900', 180.0), ('R903', 180.0), ('RISO-U', 180.0)
), held AS (
    SELECT t.facility_id, upper(rtrim(s.sys_sample_code)) AS sys_sample_code, t.test_id,
           upper(rtrim(t.analytic_method)) AS analytic_method, s.sample_date, t.analysis_date,
           date_diff('microsecond', s.sample_date, t.analysis_date) / 86400000000.0 AS days_held,
           CAST(h.holding_days AS DOUBLE) AS holding_days
    FROM lab_test t
    JOIN holding h ON h.analytic_method = upper(rtrim(t.analytic_method))
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    WHERE t.facility_id = 14 AND t.analysis_date IS NOT NULL
)
SELECT * FROM held WHERE days_held > holding_days

-- Days from sampling to analysis and delivery per laboratory and SDG of every site, with the late share.
WITH per_sample AS (
    SELECT upper(rtrim(t.lab_name_code)) AS lab_name_code, coalesce(upper(rtrim(t.lab_sdg)), 'no data') AS lab_sdg,
           s.facility_id, s.sample_id,
           CAST(max(t.analysis_date) AS DATE) - CAST(min(s.sample_date) AS DATE) AS analysis_days,
           CAST(max(e.edd_date) AS DATE) - CAST(min(s.sample_date) AS DATE) AS delivery_days
    FROM lab_test t
    JOIN field_sample s ON s.facility_id = t.facility_id AND s.sample_id = t.sample_id
    LEFT JOIN edd_load e ON e.ebatch = t.ebatch
    GROUP BY ALL
)
SELECT lab_name_code, lab_sdg, count(*) AS samples, avg(analysis_days) AS avg_analysis_days,
       max(analysis_days) AS max_analysis_days, avg(delivery_days) AS avg_delivery_days,
       max(delivery_days) AS max_delivery_days, count(*) FILTER (delivery_days > 30) AS late_samples,
       count(*) FILTER (delivery_days > 30) / nullif(count(delivery_days), 0) AS late_share
FROM per_sample
GROUP BY ALL

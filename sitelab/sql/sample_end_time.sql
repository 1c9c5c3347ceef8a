-- Every sample's end time from its duration in minutes, hours or days.
SELECT sample_id, sample_date,
       sample_date + to_microseconds(CAST(CAST(duration * CASE lower(trim(duration_unit))
                                                  WHEN 'min' THEN 60 WHEN 'hr' THEN 3600 WHEN 'day' THEN 86400 END
                                              AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS sample_end_date
FROM field_sample

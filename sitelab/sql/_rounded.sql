-- Shared fragment: v rounded to n significant figures, half away from zero; d is v as a decimal.
CASE WHEN v IS NULL OR n IS NULL THEN v
                      WHEN v = 0 THEN 0.0
                      WHEN d IS NULL THEN v
                      ELSE coalesce(CASE CAST(n - 1 - floor(log10(abs(v))) AS INTEGER)
                           WHEN -20 THEN round(d, -20)::DOUBLE
                           WHEN -19 THEN round(d, -19)::DOUBLE
                           WHEN -18 THEN round(d, -18)::DOUBLE
                           WHEN -17 THEN round(d, -17)::DOUBLE
                           WHEN -16 THEN round(d, -16)::DOUBLE
                           WHEN -15 THEN round(d, -15)::DOUBLE
                           WHEN -14 THEN round(d, -14)::DOUBLE
                           WHEN -13 THEN round(d, -13)::DOUBLE
                           WHEN -12 THEN round(d, -12)::DOUBLE
                           WHEN -11 THEN round(d, -11)::DOUBLE
                           WHEN -10 THEN round(d, -10)::DOUBLE
                           WHEN -9 THEN round(d, -9)::DOUBLE
                           WHEN -8 THEN round(d, -8)::DOUBLE
                           WHEN -7 THEN round(d, -7)::DOUBLE
                           WHEN -6 THEN round(d, -6)::DOUBLE
                           WHEN -5 THEN round(d, -5)::DOUBLE
                           WHEN -4 THEN round(d, -4)::DOUBLE
                           WHEN -3 THEN round(d, -3)::DOUBLE
                           WHEN -2 THEN round(d, -2)::DOUBLE
                           WHEN -1 THEN round(d, -1)::DOUBLE
                           WHEN 0 THEN round(d, 0)::DOUBLE
                           WHEN 1 THEN round(d, 1)::DOUBLE
                           WHEN 2 THEN round(d, 2)::DOUBLE
                           WHEN 3 THEN round(d, 3)::DOUBLE
                           WHEN 4 THEN round(d, 4)::DOUBLE
                           WHEN 5 THEN round(d, 5)::DOUBLE
                           WHEN 6 THEN round(d, 6)::DOUBLE
                           WHEN 7 THEN round(d, 7)::DOUBLE
                           WHEN 8 THEN round(d, 8)::DOUBLE
                           WHEN 9 THEN round(d, 9)::DOUBLE
                           WHEN 10 THEN round(d, 10)::DOUBLE
                           WHEN 11 THEN round(d, 11)::DOUBLE
                           WHEN 12 THEN round(d, 12)::DOUBLE
                           WHEN 13 THEN round(d, 13)::DOUBLE
                           WHEN 14 THEN round(d, 14)::DOUBLE
                           WHEN 15 THEN round(d, 15)::DOUBLE
                           WHEN 16 THEN round(d, 16)::DOUBLE
                           WHEN 17 THEN round(d, 17)::DOUBLE
                           WHEN 18 THEN round(d, 18)::DOUBLE
                      END, v) END

-- Samples of every site from 2015-01-01 through midnight after 2015-01-31.
SELECT sample_id, sample_date FROM field_sample
WHERE sample_date >= TIMESTAMP '2015-01-01 00:00:00' AND sample_date <= TIMESTAMP '2015-02-01 00:00:00'

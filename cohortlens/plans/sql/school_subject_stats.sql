WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM grade_records) WHERE rn = 1),
u AS (SELECT school_id, lower(trim(subject)) AS subject, mark FROM d
      WHERE mark IS NOT NULL AND NOT isnan(mark) AND mark >= 0 AND mark <= 20)
SELECT school_id, subject, CAST(count(*) AS BIGINT) AS n, avg(mark) AS mean, stddev_samp(mark) AS std_dev, min(mark) AS minimum,
       quantile_cont(mark, 0.25) AS q1, quantile_cont(mark, 0.5) AS median, quantile_cont(mark, 0.75) AS q3, max(mark) AS maximum
FROM u GROUP BY school_id, subject

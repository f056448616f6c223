WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prediction_id) AS rn FROM model_predictions) WHERE rn = 1),
c AS (SELECT run_id, model, count(*) AS n_test,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM p GROUP BY run_id, model)
SELECT run_id, model, CAST(n_test AS BIGINT) AS n_test, CAST(fp + fn AS BIGINT) AS n_errors,
       CAST(fp AS BIGINT) AS n_false_positives, CAST(fn AS BIGINT) AS n_false_negatives,
       100.0 * (fp + fn) / n_test AS error_rate_pct,
       CASE WHEN fp > fn THEN 'positive' WHEN fp < fn THEN 'negative' ELSE 'balanced' END AS bias
FROM c

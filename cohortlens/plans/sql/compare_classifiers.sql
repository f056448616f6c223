WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prediction_id) AS rn FROM model_predictions) WHERE rn = 1),
a AS (SELECT run_id, model, round_even(((count(*) FILTER (WHERE label = prediction)) / count(*)) * 10000, 0) / 10000 AS acc
      FROM p GROUP BY run_id, model),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY acc DESC, (model = 'logistic_regression') DESC, model) AS k FROM a)
SELECT b.run_id, b.model AS selected_model, b.acc AS accuracy, o.acc AS other_accuracy
FROM r b LEFT JOIN r o ON b.run_id = o.run_id AND o.k = 2 WHERE b.k = 1

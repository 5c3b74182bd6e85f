"""Reference SQL (DuckDB dialect) stating what the feedback jobs return."""

FEEDBACK_CTE = """
WITH fb AS (SELECT * FROM feedback QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY received_at) = 1)"""

THRESHOLD_METRICS_SQL = FEEDBACK_CTE + """
, c AS (SELECT count(*) FILTER (WHERE y_pred_prob >= 0.35 AND y_true = 1) AS tp,
               count(*) FILTER (WHERE y_pred_prob >= 0.35 AND y_true <> 1) AS fp,
               count(*) FILTER (WHERE y_pred_prob < 0.35 AND y_true = 1) AS fn,
               count(*) FILTER (WHERE y_pred_prob < 0.35 AND y_true <> 1) AS tn FROM fb)
SELECT tp, fp, fn, tn,
  round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
  round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
  round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1
FROM c"""

ROC_AUC_SQL = FEEDBACK_CTE + """
, p AS (SELECT y_pred_prob AS s FROM fb WHERE y_true = 1), n AS (SELECT y_pred_prob AS s FROM fb WHERE y_true <> 1)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
  CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0 THEN
    (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) FROM p, n)
    / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS roc_auc"""

_CURVE = FEEDBACK_CTE + """
, t AS (SELECT DISTINCT y_pred_prob AS threshold FROM fb),
tot AS (SELECT count(*) FILTER (WHERE y_true = 1) AS P FROM fb),
pts AS (SELECT t.threshold,
  (SELECT count(*) FROM fb WHERE y_pred_prob >= t.threshold) AS predicted_positive,
  (SELECT count(*) FROM fb WHERE y_pred_prob >= t.threshold AND y_true = 1) AS tp
  FROM t),
curve AS (SELECT threshold, predicted_positive, tp, tp / predicted_positive AS precision,
  CASE WHEN P > 0 THEN tp / P END AS recall FROM pts, tot)"""

PR_CURVE_SQL = _CURVE + " SELECT * FROM curve"

PR_AUC_SQL = _CURVE + """
, ordered AS (SELECT *, lag(recall, 1, 0.0) OVER (ORDER BY threshold DESC) AS pr,
                        lag(precision, 1, 1.0) OVER (ORDER BY threshold DESC) AS pp FROM curve)
SELECT CASE WHEN (SELECT P FROM tot) > 0 THEN sum((recall - pr) * (precision + pp) / 2) END AS pr_auc FROM ordered"""

DRIFT_SIGNAL_SQL = FEEDBACK_CTE + """
SELECT feedback_id, client_id, received_at,
  CASE WHEN (y_pred_prob >= 0.5) = (y_true = 1) THEN 1 ELSE 0 END AS correct FROM fb"""

CLIENT_BUFFER_SQL = FEEDBACK_CTE + """
SELECT feedback_id, client_id, received_at, y_true, y_pred_prob, features FROM fb
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY received_at DESC, feedback_id DESC) <= 10000"""

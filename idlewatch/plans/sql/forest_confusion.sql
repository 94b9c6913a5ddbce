-- uses: labelled_scores
WITH outcomes AS (
    SELECT setting.model, positive, score > setting.cutoff AS flagged
    FROM (SELECT *, unnest((SELECT list(c) FROM forest_cutoffs c)) AS setting FROM labelled_scores)
)
SELECT model,
    count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
    count(*) FILTER (NOT flagged AND positive) AS fn,
    count(*) FILTER (NOT flagged AND NOT positive) AS tn,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp + tn) / count(*) AS accuracy
FROM outcomes
GROUP BY model

-- uses: forest_roc_curve
WITH points AS (
    SELECT point_no, threshold, if(point_no = 0, 1, tp / (tp + fp)) AS "precision",
        coalesce(tpr, 0) AS recall
    FROM forest_roc_curve
), areas AS (
    SELECT *,
        (recall - lag(recall) OVER along) * ("precision" + lag("precision") OVER along) / 2 AS area
    FROM points
    WINDOW along AS (ORDER BY point_no)
)
SELECT * EXCLUDE (area), coalesce(sum(area) OVER (), 0) AS pr_auc FROM areas

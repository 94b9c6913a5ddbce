-- uses: labelled_scores
WITH steps AS (
    SELECT round(score, 9) AS threshold, count(*) FILTER (positive) AS hits,
        count(*) FILTER (NOT positive) AS misses
    FROM labelled_scores GROUP BY 1
    UNION ALL
    SELECT NULL, 0, 0
), points AS (
    SELECT row_number() OVER down - 1 AS point_no, threshold,
        (sum(hits) OVER down)::BIGINT AS tp, (sum(misses) OVER down)::BIGINT AS fp,
        tp / nullif(sum(hits) OVER (), 0) AS tpr, fp / nullif(sum(misses) OVER (), 0) AS fpr
    FROM steps
    WINDOW down AS (ORDER BY threshold DESC NULLS FIRST)
), areas AS (
    SELECT *, (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS area
    FROM points
    WINDOW along AS (ORDER BY point_no)
)
SELECT * EXCLUDE (area), sum(area) OVER () AS roc_auc FROM areas

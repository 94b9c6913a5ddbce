-- uses: deployed_forest_scores, frame_labels
-- The isotonic fit at a score is the greatest, over all stretches that start at or before it, of the
-- least share of faults that such a stretch can have if it reaches the score. Runs of scores whose
-- shares do not rise are taken together first, as the fit cannot rise within them.
WITH scored AS (
    SELECT log_id, frame_idx, label, round(score, 9) AS score
    FROM deployed_forest_scores LEFT JOIN frame_labels USING (log_id, frame_idx)
), ties AS (
    SELECT score, sum(label) AS positives, count(*) AS n,
        avg(label) > lag(avg(label)) OVER (ORDER BY score) AS rises
    FROM scored WHERE label IS NOT NULL GROUP BY score
), runs AS (
    SELECT min(score) AS since, sum(positives) AS positives, sum(n) AS n
    FROM (SELECT *, count(*) FILTER (rises) OVER (ORDER BY score) AS run FROM ties)
    GROUP BY run
), totals AS (
    SELECT *, sum(positives) OVER so_far AS all_positives, sum(n) OVER so_far AS all_n
    FROM runs WINDOW so_far AS (ORDER BY since)
), stretches AS (
    SELECT b.since,
        min((b.all_positives - a.all_positives + a.positives) / (b.all_n - a.all_n + a.n))
            OVER (PARTITION BY a.since ORDER BY b.since DESC) AS least_share
    FROM totals a JOIN totals b ON a.since <= b.since
), steps AS (
    SELECT since, max(least_share) AS probability FROM stretches GROUP BY since
)
SELECT scored.*, coalesce(probability, (SELECT min(probability) FROM steps)) AS probability
FROM scored ASOF LEFT JOIN steps ON score >= since

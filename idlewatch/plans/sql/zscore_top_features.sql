-- uses: zscores
SELECT log_id, feature, max(zscore) AS importance,
    row_number() OVER (PARTITION BY log_id ORDER BY round(importance, 6) DESC, feature)::INT
        AS place
FROM zscores
GROUP BY log_id, feature
QUALIFY place <= 5

-- uses: readings
-- The deployed forest's scores with gaps filled in two ways: by the log's 'mean' and by 'zero'.
WITH RECURSIVE filled AS MATERIALIZED (
    SELECT log_id, frame_idx, sensor, unnest(['mean', 'zero']) AS filling,
        coalesce(value, unnest([log_mean, 0])) AS value
    FROM (SELECT *, avg(value) OVER (PARTITION BY log_id, sensor) AS log_mean FROM readings)
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes, recursive := true)
    FROM forest_trees
), walk AS (
    SELECT *, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS pos, 0 AS depth
    FROM (SELECT log_id, frame_idx, filling FROM filled GROUP BY ALL HAVING count(value) = 19)
    UNION ALL
    SELECT log_id, frame_idx, filling, tree_id,
        if(value <= threshold, left_pos, right_pos), depth + 1
    FROM walk JOIN tree_nodes USING (tree_id, pos)
    JOIN filled USING (log_id, frame_idx, filling, sensor)
), depths AS (
    SELECT *, if(sample_count <= 2, sample_count - 1,
        2 * (ln(greatest(sample_count - 1, 1)) + 0.5772156649015329)
            - 2 * (sample_count - 1) / sample_count) AS expected
    FROM tree_nodes
)
SELECT log_id, frame_idx, filling, avg(depth + expected) AS mean_path_length,
    pow(2, -avg(depth + expected) / (SELECT max(expected) FROM depths)) AS score
FROM walk JOIN depths USING (tree_id, pos)
WHERE sensor IS NULL
GROUP BY log_id, frame_idx, filling

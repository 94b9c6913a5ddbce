-- uses: forest_scores
SELECT * EXCLUDE (filling) FROM forest_scores WHERE filling = 'mean'

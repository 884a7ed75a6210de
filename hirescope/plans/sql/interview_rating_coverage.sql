-- Rows with and without a rating per stage.
SELECT stage_name, count(scorecard_rating) AS with_scorecard, count(*) - count(scorecard_rating) AS without_scorecard
FROM pipeline_stages GROUP BY 1

SELECT * FROM (
  WITH complete AS (
    SELECT * FROM deck_results WHERE win_rate IS NOT NULL AND season IS NOT NULL AND deck IS NOT NULL
  )
  SELECT deck, season, sum(round(win_rate * 100)) / (count(*) * 100.0) AS avg_win_rate,
         CAST(sum(n_matches) AS BIGINT) AS total_matches
  FROM complete
  GROUP BY deck, season
  HAVING sum(n_matches) > 0.001 * (SELECT sum(n_matches) FROM complete)
)

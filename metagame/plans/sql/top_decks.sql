SELECT * FROM (
  WITH complete AS (
    SELECT * FROM deck_results WHERE win_rate IS NOT NULL AND season IS NOT NULL AND deck IS NOT NULL
  ), popular AS (
    SELECT deck, season, sum(round(win_rate * 100)) / (count(*) * 100.0) AS avg_win_rate,
           CAST(sum(n_matches) AS BIGINT) AS total_matches
    FROM complete GROUP BY deck, season
    HAVING sum(n_matches) > 0.001 * (SELECT sum(n_matches) FROM complete)
  ), best AS (
    SELECT *, row_number() OVER (ORDER BY avg_win_rate DESC, deck, season) AS position FROM popular
  )
  SELECT CAST(position AS INTEGER) AS position, deck, season, avg_win_rate, total_matches,
         CAST(round_even(avg_win_rate * 100 * 100, 0) / 100 AS VARCHAR) || '%' AS win_rate_label
  FROM best WHERE position <= 10
)

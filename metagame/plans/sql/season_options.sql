SELECT CAST(row_number() OVER (ORDER BY season) AS INTEGER) AS position, season
FROM (SELECT DISTINCT season FROM deck_results WHERE season IS NOT NULL)

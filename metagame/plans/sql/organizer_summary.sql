SELECT organizer, count(*) AS n_tournaments, CAST(sum(n_players) AS BIGINT) AS n_entrants,
       min(started_at) AS first_start, max(started_at) AS last_start
FROM tournaments GROUP BY organizer

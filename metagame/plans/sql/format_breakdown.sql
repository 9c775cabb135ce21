SELECT format, count(*) AS n_tournaments, count(*) / (SELECT count(*) FROM tournaments) AS share,
       CAST(sum(n_players) AS BIGINT) AS n_entrants
FROM tournaments GROUP BY format

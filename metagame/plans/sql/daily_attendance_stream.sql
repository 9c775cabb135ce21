SELECT CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.000Z') AS DATE) AS day, count(*) AS n_tournaments,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(nb_players, '[0-9]+') THEN TRY_CAST(nb_players AS INTEGER) END), 0) AS BIGINT) AS n_entrants
FROM first_docs GROUP BY 1

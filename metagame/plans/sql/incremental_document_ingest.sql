SELECT id AS tournament_id, name, try_strptime(date, '%Y-%m-%dT%H:%M:%S.000Z') AS started_at,
       organizer, format,
       CASE WHEN regexp_full_match(nb_players, '[0-9]+') THEN TRY_CAST(nb_players AS INTEGER) END AS n_players
FROM first_docs

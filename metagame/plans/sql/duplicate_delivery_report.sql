SELECT id AS tournament_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT (name, date, organizer, format, nb_players, players, matches)) > 1 AS changed
FROM tournament_docs GROUP BY id HAVING count(*) > 1

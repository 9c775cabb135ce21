SELECT source_file, id AS tournament_id, 'bad_date' AS reason, CAST(NULL AS INTEGER) AS item
FROM current_docs
WHERE NOT coalesce(regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.000Z'), false)
   OR try_strptime(date, '%Y-%m-%dT%H:%M:%S.000Z') IS NULL
UNION ALL
SELECT source_file, id, 'bad_player_count', NULL
FROM current_docs WHERE NOT coalesce(regexp_full_match(nb_players, '[0-9]+'), false)
UNION ALL
SELECT source_file, tournament_id,
       CASE WHEN coalesce(len(m.match_results), 0) < 2 THEN 'short_match' ELSE 'null_score' END,
       CAST(match_seq AS INTEGER)
FROM match_elems
WHERE coalesce(len(m.match_results), 0) < 2
   OR m.match_results[1].score IS NULL OR m.match_results[2].score IS NULL

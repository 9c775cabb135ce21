SELECT id, source_file, received_at, CAST(coalesce(len(matches), 0) AS INTEGER) AS n_matches
FROM current_docs

SELECT source_file, tournament_id, started_at, received_at,
       (epoch_us(received_at) - epoch_us(started_at)) / 3600000000.0 AS delay_hours
FROM (
  SELECT DISTINCT source_file, id AS tournament_id,
         try_strptime(date, '%Y-%m-%dT%H:%M:%S.000Z') AT TIME ZONE 'UTC' AS started_at, received_at
  FROM tournament_docs
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.000Z'))
WHERE started_at IS NOT NULL AND received_at > started_at + INTERVAL 7 DAY

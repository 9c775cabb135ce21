SELECT card_url, count(*) AS n_lines, count(DISTINCT tournament_id) AS n_tournaments
FROM deck_cards dc
WHERE lower(card_type) = 'pokémon'
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.card_url = dc.card_url)
GROUP BY card_url

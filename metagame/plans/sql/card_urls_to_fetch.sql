SELECT card_url, count(*) AS n_lines
FROM all_lines l
WHERE lower(card_type) = 'pokémon'
  AND NOT EXISTS (SELECT 1 FROM usable_pages u WHERE u.card_url = l.card_url)
GROUP BY card_url

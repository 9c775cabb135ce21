SELECT DISTINCT card_type, card_name, card_url FROM all_lines

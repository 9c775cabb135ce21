SELECT * FROM (
  WITH blocks AS (
    SELECT card_url,
      regexp_extract(html, '(?s)<p\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?card-text-title(?:\s[^"]*)?"[^>]*>(.*?)</p\s*>', 1) AS title,
      CASE WHEN regexp_matches(html, '(?s)<p\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?card-text-type(?:\s[^"]*)?"[^>]*>')
           THEN regexp_extract(html, '(?s)<p\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?card-text-type(?:\s[^"]*)?"[^>]*>(.*?)</p\s*>', 1) END AS ctype,
      CASE WHEN regexp_matches(html, '(?s)<p\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?card-text-wrr(?:\s[^"]*)?"[^>]*>')
           THEN regexp_extract(html, '(?s)<p\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?card-text-wrr(?:\s[^"]*)?"[^>]*>(.*?)</p\s*>', 1) END AS wrr
    FROM usable_pages
    WHERE card_url IN (SELECT card_url FROM wanted_urls)
  ), texts AS (
    SELECT card_url,
      replace(replace(regexp_replace(title, '<[^>]*>', '', 'g'), '&#x27;', ''''), '&amp;', '&') AS title_text,
      regexp_replace(ctype, '<[^>]*>', '', 'g') AS type_text,
      CASE WHEN regexp_matches(ctype, '(?s)<a\b')
           THEN replace(replace(regexp_replace(regexp_extract(ctype, '(?s)<a\b[^>]*>(.*?)</a\s*>', 1), '<[^>]*>', '', 'g'),
                '&#x27;', ''''), '&amp;', '&') END AS parent,
      string_split(replace(replace(regexp_replace(wrr, '<[^>]*>', chr(10), 'g'), '&#x27;', ''''), '&amp;', '&'), chr(10)) AS lines
    FROM blocks
  ), parsed AS (
    SELECT t.card_url, c.name,
      CASE WHEN regexp_matches(title_text, '-\s*(\w+)\s*-\s*(\d+)\s*HP')
           THEN regexp_extract(title_text, '-\s*(\w+)\s*-\s*(\d+)\s*HP', 1) END AS element,
      CASE WHEN regexp_matches(title_text, '-\s*(\w+)\s*-\s*(\d+)\s*HP')
           THEN TRY_CAST(regexp_extract(title_text, '-\s*(\w+)\s*-\s*(\d+)\s*HP', 2) AS INTEGER) END AS hp,
      CASE WHEN contains(type_text, 'Basic') THEN 'Basic'
           WHEN contains(type_text, 'Stage 1') THEN 'Stage 1'
           WHEN contains(type_text, 'Stage 2') THEN 'Stage 2' END AS stage,
      regexp_replace(parent, '^\s+|\s+$', '', 'g') AS evolves_from,
      list_filter(lines, lambda l: contains(l, 'Weakness:')) AS weak,
      list_filter(lines, lambda l: contains(l, 'Retreat:') AND NOT contains(l, 'Weakness:')) AS ret,
      c.set_code
    FROM texts t JOIN catalog c ON c.card_url = t.card_url
  )
  SELECT card_url, name, element, hp, stage, evolves_from,
    CASE WHEN len(weak) > 0 THEN regexp_replace(split_part(weak[len(weak)], 'Weakness:', 2), '^\s+|\s+$', '', 'g') END AS weakness,
    CASE WHEN len(ret) > 0 THEN regexp_replace(split_part(ret[len(ret)], 'Retreat:', 2), '^\s+|\s+$', '', 'g') END AS retreat,
    set_code
  FROM parsed
)

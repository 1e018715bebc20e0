-- Type words: a dot is added to short words without '-', '.', 'парк' or 'край'; both lower-cased.
WITH
tw AS (
  SELECT dict, id, level, shortname, name,
    CASE WHEN shortname IS NULL THEN NULL
         WHEN strpos(shortname, '-') > 0 OR strpos(shortname, '.') > 0
           OR strpos(shortname, 'парк') > 0 OR strpos(shortname, 'край') > 0 THEN lower(shortname)
         ELSE lower(shortname || '.') END AS short_word,
    lower(name) AS full_word
  FROM (SELECT DISTINCT * FROM object_types)
)
SELECT dict, id, level, short_word, full_word FROM tw

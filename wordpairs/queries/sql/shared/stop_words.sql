-- Every list's words as `stop_words`, and those of the English list as `english_stop`.
stop_words AS (
  SELECT DISTINCT list_name, regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM (SELECT list_name, unnest(regexp_split_to_array(line, '[\r\n]')) AS entry FROM stop_lines)
  WHERE word <> ''),
english_stop AS (SELECT word FROM stop_words WHERE list_name = 'eng')

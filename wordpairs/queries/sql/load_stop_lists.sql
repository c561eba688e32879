WITH {{stop_words}}
SELECT list_name, word FROM stop_words

WITH {{stop_words}}
SELECT word FROM english_stop

-- The texts to be judged as messages.
SELECT * FROM topic_messages

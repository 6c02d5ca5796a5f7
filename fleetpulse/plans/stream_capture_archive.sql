SELECT value FROM feed_messages

SELECT * FROM website_sessions

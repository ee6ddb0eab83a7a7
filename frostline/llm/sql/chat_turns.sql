SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations

SELECT user_id, COLUMNS('^(tier|country|variant|source)_|^device_(mobile|tablet|web)')
FROM (${user_features})

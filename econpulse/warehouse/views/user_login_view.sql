SELECT user_id, username, password_hash, salt, email, is_active, updated_at
FROM {auth}.app_users

SELECT t.id, t.user_id, t.amount, t.currency
FROM db_transactions t
WHERE NOT EXISTS (SELECT 1 FROM db_users u WHERE u.id = t.user_id)

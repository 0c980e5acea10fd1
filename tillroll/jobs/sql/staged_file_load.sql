-- The customer master, which the trip through text files must not change.
SELECT * FROM shop_users

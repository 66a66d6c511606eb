-- The blacklist entries, unchanged.
SELECT * FROM passport_blacklist

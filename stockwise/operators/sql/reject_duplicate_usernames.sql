SELECT f.seq,
       CASE WHEN f.username IS NOT NULL
             AND (EXISTS (SELECT 1 FROM users u WHERE u.username = f.username)
                  OR EXISTS (SELECT 1 FROM account_feed g WHERE g.username = f.username AND g.seq < f.seq))
            THEN 'duplicate_username' END AS reject_reason
FROM account_feed f

WITH ruled AS (
  SELECT *,
         CASE WHEN username IS NULL OR username = '' THEN 'missing_username'
              WHEN password IS NULL OR password = '' THEN 'missing_password'
              WHEN role IS NULL OR role NOT IN ('pharmacist', 'doctor', 'nurse', 'admin', 'user') THEN 'bad_role'
         END AS rule
  FROM account_feed),
decided AS (
  SELECT r.*,
         coalesce(rule,
           CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.username = r.username)
                  OR EXISTS (SELECT 1 FROM ruled g WHERE g.rule IS NULL AND g.username = r.username AND g.seq < r.seq)
                THEN 'duplicate_username' END) AS reject_reason
  FROM ruled r)
SELECT seq,
       CASE WHEN reject_reason IS NULL THEN
         (SELECT coalesce(max(id), 0) FROM users)
         + row_number() OVER (PARTITION BY reject_reason IS NULL ORDER BY seq) END AS id,
       username,
       CASE WHEN reject_reason IS NULL THEN sha256(password) END AS password,
       role,
       CASE WHEN reject_reason IS NULL THEN coalesce(created_at, TIMESTAMP '{now}') END AS created_at,
       reject_reason
FROM decided

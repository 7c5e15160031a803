WITH docs AS (
  SELECT path, trim(value, E' \t\n\r') AS text FROM account_docs),
objects AS (
  SELECT path, CAST(text AS JSON) AS doc FROM docs
  WHERE json_valid(text) AND starts_with(text, '{{') AND ends_with(text, '}}')),
pairs AS (
  SELECT path, unnest(json_keys(doc)) AS username, unnest(CAST(json_extract(doc, '$.*') AS JSON[])) AS entry,
         unnest(generate_series(1, len(json_keys(doc)))) AS pos
  FROM objects),
last AS (
  SELECT path, username, entry FROM (
    SELECT *, row_number() OVER (PARTITION BY path, username ORDER BY pos DESC) AS rn FROM pairs)
  WHERE rn = 1),
shaped AS (
  SELECT path, username, entry, json_type(entry) AS kind,
         json_type(entry) = 'OBJECT' AND json_exists(entry, '$.password') AS has_password
  FROM last)
SELECT path, username,
       CASE WHEN has_password THEN
              CASE WHEN json_type(json_extract(entry, '$.password')) = 'VARCHAR'
                   THEN json_extract_string(entry, '$.password')
                   ELSE CAST(json_extract(entry, '$.password') AS VARCHAR) END
            WHEN kind = 'VARCHAR' THEN json_extract_string(entry, '$')
            ELSE CAST(entry AS VARCHAR) END AS password,
       CASE WHEN has_password AND json_type(json_extract(entry, '$.role')) = 'VARCHAR'
            THEN json_extract_string(entry, '$.role') ELSE 'user' END AS role
FROM shaped

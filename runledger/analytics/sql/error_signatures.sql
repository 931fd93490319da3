-- Group failures by code and masked message, to see which recur and how far they spread.
SELECT error_code, signature, count(*) AS failures, count(DISTINCT pipeline_run_id) AS runs,
       count(DISTINCT factory_name) AS factories,
       min(last_updated) AS first_seen, max(last_updated) AS last_seen
FROM (
    SELECT *,
           if(json_type(error_json, '$.errorCode') = 'VARCHAR',
              error_json ->> '$.errorCode', NULL) AS error_code,
           if(json_type(error_json, '$.message') = 'VARCHAR',
              error_json ->> '$.message', NULL) AS message,
           message.regexp_replace($$'[^']*'$$, '?', 'g')
                  .regexp_replace('[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g')
                  .regexp_replace('[[:space:]]+', ' ', 'g')
                  .trim(' ')
                  .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS signature
    FROM activities
    WHERE status = 'Failed'
)
GROUP BY ALL

-- Each payload with its status. DuckDB accepts NaN, Infinity, trailing commas and repeated keys,
-- so those are looked for separately.
-- uses: payloads
WITH parsed AS (
    SELECT *,
           CASE WHEN json_valid(payload) AND NOT regexp_matches(
                    regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN payload END AS doc
    FROM payloads
), repeating AS (
    SELECT DISTINCT doc
    FROM (SELECT DISTINCT doc FROM parsed), json_tree(doc) AS node
    WHERE node.key IS NOT NULL
    GROUP BY doc, node.parent, node.key
    HAVING count(*) > 1
)
SELECT * REPLACE (if(status = 'object', doc, NULL) AS doc)
FROM (
    SELECT *,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
                WHEN doc IS NULL OR doc IN (FROM repeating) THEN 'malformed'
                WHEN json_type(doc) = 'OBJECT' THEN 'object'
                ELSE 'not_object' END AS status
    FROM parsed
)

SELECT 'api_users' AS table_name, id, count(*) AS copies, count(DISTINCT content) AS versions
FROM (SELECT * EXCLUDE (doc_seq) FROM api_users WHERE id IS NOT NULL) AS content
GROUP BY id HAVING copies > 1
UNION ALL
SELECT 'api_carts', id, count(*) AS copies, count(DISTINCT content)
FROM (SELECT * EXCLUDE (doc_seq) FROM api_carts WHERE id IS NOT NULL) AS content
GROUP BY id HAVING copies > 1

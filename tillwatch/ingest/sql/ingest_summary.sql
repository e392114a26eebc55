-- uses: classified_responses, landed_documents
SELECT *, if(documents > 0, 'success', 'empty') AS status
FROM (
    SELECT
        endpoint,
        count(response_id) AS responses,
        count(*) FILTER (NOT usable) AS unusable_responses,
        count(DISTINCT request_id) AS requests,
        requests - count(DISTINCT request_id) FILTER (usable) AS unanswered_requests,
        (SELECT count(*) FROM landed_documents AS landed WHERE landed.endpoint = endpoints.endpoint) AS documents
    FROM (VALUES ('users'), ('carts')) AS endpoints (endpoint)
    LEFT JOIN classified_responses USING (endpoint)
    GROUP BY endpoint
)

-- All columns but the name of the problem.
-- uses: classified_responses
SELECT
    response_id, request_id, endpoint, fetched_at, http_status,
    NOT bool_or(usable) OVER (PARTITION BY endpoint, request_id) AS needs_refetch
FROM classified_responses
QUALIFY NOT usable

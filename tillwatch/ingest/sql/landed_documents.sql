-- uses: classified_responses
SELECT
    endpoint,
    response_id,
    unnest(range(json_array_length(documents)::bigint))::int AS doc_index,
    unnest(documents::json[]) AS document
FROM (
    SELECT * FROM classified_responses
    WHERE usable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY endpoint, request_id)
)

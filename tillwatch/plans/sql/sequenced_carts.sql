-- uses: ingest_carts
SELECT row_number() OVER (ORDER BY response_id, doc_index) AS doc_seq, * FROM ingest_carts

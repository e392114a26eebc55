-- uses: loaded_lines
SELECT row_number() OVER () AS order_id, *, TIMESTAMP '2000-01-01' AS created_at FROM loaded_lines

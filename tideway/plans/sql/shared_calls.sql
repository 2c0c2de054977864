-- uses: keyed_blocks
SELECT b.request_id, b.block_no, b.station_id, b.product, b.block_begin, b.block_end,
       l.request_id AS leader_request_id, l.block_no AS leader_block_no,
       l.request_id = b.request_id AND l.block_no = b.block_no AS is_leader
FROM keyed_blocks AS b
JOIN keyed_blocks AS l ON l.call = b.call AND l.block_begin <= b.block_begin AND b.block_end <= l.block_end
QUALIFY row_number() OVER (PARTITION BY b.request_id, b.block_no
                           ORDER BY l.block_end DESC, l.block_begin, l.request_id, l.block_no) = 1

-- uses: post_journal
SELECT book_id, sequence, if(status = 'POSTED', 'READY', status) AS status, line_count, imbalance
FROM post_journal

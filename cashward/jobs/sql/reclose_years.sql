-- A reversal reuses its entry's number, so it leaves the next number as it was. The years are
-- closed, which hides a missing account behind PERIOD_ERROR until they are reopened.
-- uses: lone_reversals, lone_adjustments, last_period, journal_lines, gl_lines
WITH reopened AS (
    SELECT book_id, year_id, doc_number AS old_number, sequence,
           if(alone = 'REVERSED' AND count(*) OVER (PARTITION BY book_id, end_year, alone) > 1,
              'NUMBER_CONFLICT', alone) AS reopen_status
    FROM lone_reversals
    WHERE is_closed
), new_entries AS (
    SELECT book_id, year_id, bool_or(account_id IS NULL OR account_id = -1) AS lacks_account,
           coalesce(sum(amount) FILTER (accnt_type IN ('R', 'E')), 0) AS new_income
    FROM journal_lines LEFT JOIN accnt ON accnt_id = account_id
    GROUP BY ALL
), old_entries AS (
    SELECT book_id, sequence,
           coalesce(sum(amount) FILTER (account_type IN ('R', 'E')), 0) AS old_income
    FROM gl_lines GROUP BY ALL
), checked AS (
    SELECT *, CASE WHEN reopen_status IN ('PERIOD_ERROR', 'NUMBER_CONFLICT') THEN 'ALREADY_CLOSED'
                   WHEN alone <> 'PERIOD_ERROR' OR period_id IS NULL THEN alone
                   WHEN lacks_account THEN 'ACCOUNT_ERROR'
                   ELSE 'CREATED' END AS own
    FROM reopened
    JOIN lone_adjustments USING (book_id, year_id)
    LEFT JOIN last_period USING (book_id, year_id)
    LEFT JOIN new_entries USING (book_id, year_id)
    LEFT JOIN old_entries USING (book_id, sequence)
), judged AS (
    SELECT *, if(own = 'CREATED' AND count(*) OVER (PARTITION BY book_id, end_year, own) > 1,
                 'NUMBER_CONFLICT', own) AS close_status
    FROM checked
)
SELECT book_id, year_id, reopen_status,
       if(reopen_status = 'REVERSED', old_number, NULL) AS reversed_doc_number, close_status,
       if(close_status = 'CREATED', doc_number, NULL) AS doc_number,
       close_status IN ('CREATED', 'NOT_ELIGIBLE', 'NO_ADJUSTMENT', 'ALREADY_CLOSED')
           AS closed_after,
       if(close_status = 'CREATED', new_income, 0) - if(reopen_status = 'REVERSED', old_income, 0)
           AS income_change
FROM judged

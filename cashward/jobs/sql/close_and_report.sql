-- uses: years, gl_lines, close_year, journal_lines
WITH lines AS (
    SELECT book_id, account_id, dist_date, amount, account_type, is_adjustment, false AS is_new
    FROM gl_lines WHERE account_id IS NOT NULL AND amount IS NOT NULL
    UNION ALL
    SELECT book_id, account_id, dist_date, amount, accnt_type, true, true
    FROM close_year JOIN journal_lines USING (book_id, year_id)
    LEFT JOIN accnt ON accnt_id = account_id
    WHERE status = 'CREATED'
), in_trial_balance AS (
    SELECT book_id, year_id, amount, coalesce(account_type, '') AS kind, is_adjustment, is_new,
           dist_date >= start_date AND account_type IN ('R', 'E') AS is_income
    FROM years JOIN lines USING (book_id)
    WHERE dist_date <= end_date OR dist_date < start_date
    QUALIFY bool_or(dist_date <= end_date) OVER (PARTITION BY book_id, year_id, account_id)
)
SELECT book_id, year_id, if(closed_after, true, is_closed) AS is_closed,
       coalesce(sum(-amount) FILTER (kind = 'A'), 0) AS assets,
       coalesce(sum(amount) FILTER (kind = 'L'), 0) AS liabilities,
       coalesce(sum(amount) FILTER (kind = 'Q'), 0) AS equity,
       coalesce(sum(amount) FILTER (kind IN ('R', 'E')), 0) AS accumulated_income,
       coalesce(sum(amount) FILTER (kind NOT IN ('A', 'L', 'Q', 'R', 'E')), 0) AS unclassified,
       coalesce(sum(amount) FILTER (is_income AND NOT is_adjustment), 0) AS accrual_income,
       coalesce(sum(amount) FILTER (is_income), 0) AS posted_income,
       coalesce(sum(amount) FILTER (is_income AND is_new), 0) AS income_change
FROM years
LEFT JOIN close_year USING (book_id, year_id)
LEFT JOIN in_trial_balance USING (book_id, year_id)
GROUP BY ALL

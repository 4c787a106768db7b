-- uses: posting_quota
SELECT * EXCLUDE (status) FROM posting_quota WHERE period_type = 'MONTHLY'

-- uses: instagram_ledger
SELECT unnest(['table', 'view']) AS kind, * FROM instagram_ledger

-- uses: stored_spellings
SELECT channel_raw, occurrences, bare_name FROM stored_spellings

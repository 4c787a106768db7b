-- uses: stored_spellings
SELECT channel_raw, occurrences, channel_name FROM stored_spellings

-- uses: stored_spellings
SELECT channel_raw, occurrences, platform FROM stored_spellings

-- uses: stored_spellings
SELECT channel_raw, occurrences, tagged_platform AS platform FROM stored_spellings

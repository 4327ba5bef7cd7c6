-- uses: history, models
SELECT start_day, end_day, episode_days FROM episode_spans

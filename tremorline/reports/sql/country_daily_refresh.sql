WITH reloaded AS (${conflict_backfill})
${country_days:reloaded}

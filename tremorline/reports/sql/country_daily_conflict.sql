${country_days:raw_conflict_events}

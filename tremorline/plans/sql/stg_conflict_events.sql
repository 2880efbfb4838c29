${staged_conflicts:raw_conflict_events}

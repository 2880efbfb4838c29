-- Each dated, typed conflict event once.
${unique_conflicts:raw_conflict_events}

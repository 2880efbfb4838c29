WITH loaded AS (${feed_conflicts})
${staged_conflicts:loaded}

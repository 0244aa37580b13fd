SELECT * FROM ${enriched_events} WHERE is_deleted = 0

SELECT * EXCLUDE (record_id) FROM $upserted_policies

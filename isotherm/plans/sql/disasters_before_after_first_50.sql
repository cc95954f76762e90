FROM $disasters_before_after_policy ORDER BY ALL NULLS FIRST LIMIT 50

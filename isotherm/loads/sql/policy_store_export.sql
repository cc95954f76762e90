SELECT * REPLACE (bm25_score_first::DOUBLE AS bm25_score_first) FROM climate_policies

-- Staged score bands with the width of the score range.
SELECT band_id, band_name, score_min, score_max, score_max - score_min AS score_range,
       risk_level, description, default_probability, recommended_action
FROM credit_score_bands

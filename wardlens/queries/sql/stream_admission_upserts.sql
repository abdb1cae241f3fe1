SELECT * EXCLUDE (origin) FROM corrected_stays

SELECT * EXCLUDE (mills) FROM cleaned_stays

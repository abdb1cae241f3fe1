SELECT * FROM corrected_stays

SELECT * FROM filter_headlines

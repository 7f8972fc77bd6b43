SELECT * FROM stg_reviews WHERE review_score BETWEEN 1 AND 5

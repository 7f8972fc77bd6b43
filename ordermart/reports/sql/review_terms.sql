SELECT term, count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_count,
       count(*) FILTER (review_score >= 4) AS high_count, avg(review_score) AS mean_score
FROM (SELECT DISTINCT review_id, review_score,
             unnest(regexp_extract_all(lower(nfc_normalize(comment_message)), '\pL+')) AS term
      FROM scored_reviews)
GROUP BY term
HAVING count(*) >= 5

SELECT DISTINCT ON (review_id)
       review_id, order_id, review_score,
       review_comment_title AS comment_title, review_comment_message AS comment_message,
       review_creation_date::TIMESTAMP AS created_at,
       review_answer_timestamp::TIMESTAMP AS answered_at
FROM raw_order_reviews
ORDER BY created_at DESC NULLS FIRST, answered_at DESC NULLS FIRST, order_id NULLS LAST,
         review_score NULLS LAST, comment_title NULLS LAST, comment_message NULLS LAST

-- Statistics per book of a relation named votes that the caller defines.
SELECT isbn_clean AS isbn,
    sum(book_rating)::DOUBLE / count(*) AS bc_rating_avg,
    count(*) AS bc_rating_count,
    stddev_samp(book_rating) AS bc_rating_stddev,
    median(book_rating::DOUBLE) AS bc_rating_median,
    sum(book_rating)::DOUBLE / count(*) / 2 AS bc_rating_normalized
FROM votes
GROUP BY isbn_clean
HAVING count(*) >= 10

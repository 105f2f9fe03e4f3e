WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS uses FROM article_tags
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together,
    a.uses AS articles_a, b.uses AS articles_b,
    count(*) * (SELECT count(DISTINCT _id) FROM tags) / (a.uses * b.uses) AS lift
FROM tags a JOIN tags b ON a._id = b._id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.uses, b.uses
HAVING together >= 2

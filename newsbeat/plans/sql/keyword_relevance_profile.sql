SELECT keyword, count(*) AS articles, count(*) FILTER (relativity >= 0.4) AS relevant,
    avg(relativity) AS mean_score, min(pub_date) AS first_date, max(pub_date) AS last_date
FROM article_tags JOIN best_scores USING (_id)
GROUP BY keyword
